WITH clues AS (
    SELECT file_id, header_no AS place, header_key || '=' || header_value AS text
    FROM vcf_header_catalog
    UNION ALL
    SELECT file_id, 0, 'record:' || arg_min_null(info_text['SVMETHOD'], line_no)
    FROM info_records GROUP BY file_id
), patterns(caller, pattern) AS (VALUES
    ('DELLY2_SV', '^record:EMBL\.DELLYv(.*)'),
    ('MANTA', '^source=GenerateSVCandidates[^ ]* (.*)'),
    ('DRAGEN_SV', '^source=DRAGEN[^ ]* (.*)'),
    ('DRAGEN_CNV', '^DRAGENVersion=.*?Version="([^"]*)"'),
    ('MELT', '^source=.*?MELTv(.*)')
)
SELECT file_id, caller, caller || 'v' || CASE
    WHEN caller = 'XHMM' THEN '2016_01_04.cc14e52'
    WHEN caller IN ('GATK_GCNV', 'GENERIC') THEN 'UNKNOWN'
    ELSE coalesce(
        arg_min(regexp_extract(text, pattern, 1), place) FILTER (regexp_matches(text, pattern)),
        'null'
    ) END AS label
FROM caller_detect LEFT JOIN patterns USING (caller) LEFT JOIN clues USING (file_id)
GROUP BY file_id, caller
