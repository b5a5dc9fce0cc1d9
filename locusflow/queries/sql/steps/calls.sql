-- One row per small-variant allele and sample.
SELECT file_id, line_no, allele_no, sample_name, gt,
    CASE WHEN cell['AD'] IS NULL THEN 0 WHEN len(string_split(cell['AD'], ',')) <= allele_no THEN -1
        ELSE coalesce(TRY_CAST(
            regexp_extract(string_split(cell['AD'], ',')[allele_no + 1], '^[+-]?[0-9]+$') AS INT
        ), 0) END AS ad,
    coalesce(ints['DP'], 0) AS dp,
    coalesce(ints['GQ'], decimals['SQ'], 0) AS gq,
    coalesce(ints['GQ']::VARCHAR, nullif(decimals['SQ'], 0)::VARCHAR, '0') AS gq_text,
    CASE WHEN contains(gt, '.') OR len(pieces) > 2 THEN 'none'
        WHEN list_sort(pieces) = ['0', '1'] THEN 'het'
        ELSE if(len(pieces) = 1 OR sex = 'male' AND chromosome_no = 23 AND x_from IS NOT NULL,
            'hemi', 'hom') || if(gt[1] = '1', '_alt', '_ref') END AS zygosity
FROM allele_split
JOIN recoded USING (file_id, line_no, allele_no)
LEFT JOIN pedigree_scan USING (set_id, sample_name)
LEFT JOIN x_specific ON release = x_release AND pos BETWEEN x_from AND x_to
