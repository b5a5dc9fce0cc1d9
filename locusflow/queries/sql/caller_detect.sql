SELECT file_id, CASE
    WHEN list_has_all(marks, ['MELTv', 'FILTER hDP']) THEN 'MELT'
    WHEN list_has_all(marks, ['GenerateSVCandidates']) THEN 'MANTA'
    WHEN list_has_all(marks, ['FILTER LowQual', 'INFO CT', 'INFO IMPRECISE']) THEN 'DELLY2_SV'
    WHEN list_has_all(marks,
        ['##DRAGENVersion', '##DRAGENCommandLine', 'FILTER cnvBinSupportRatio'])
        THEN 'DRAGEN_CNV'
    WHEN list_has_all(marks, ['DRAGEN', 'FILTER MinQUAL', 'INFO MATEID']) THEN 'DRAGEN_SV'
    WHEN list_has_all(marks, ['FORMAT QSE', 'FORMAT QSS']) THEN 'GATK_GCNV'
    WHEN list_has_all(marks, ['FORMAT NDQ', 'FORMAT DSCVR']) THEN 'XHMM'
    ELSE 'GENERIC' END AS caller
FROM input_files LEFT JOIN (
    SELECT file_id, flatten(list([
        '##' || header_key,
        header_key || ' ' || declared_id,
        if(header_key = 'source',
            regexp_extract(header_value, '^(MELTv|GenerateSVCandidates|DRAGEN)'), NULL)
    ])) AS marks
    FROM vcf_header_catalog GROUP BY file_id
) USING (file_id)
WHERE kind = 'sv'
