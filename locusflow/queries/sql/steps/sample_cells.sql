-- Each record once per sample of its file, with the values that are not missing as maps.
SELECT *, map([p[1] FOR p IN pairs], [p[2] FOR p IN pairs]) AS cell,
    map(map_keys(cell), [
        TRY_CAST(regexp_extract(v, '^[+-]?[0-9]+$') AS INT) FOR v IN map_values(cell)
    ]) AS ints,
    map(map_keys(cell), [
        if(isfinite(TRY_CAST(v AS DOUBLE)), TRY_CAST(v AS DOUBLE), NULL) FOR v IN map_values(cell)
    ]) AS decimals
FROM (
    SELECT file_id, line_no, kind, sample_name, sample_no, [
        p FOR p IN list_zip(
            string_split(coalesce(format_keys, ''), ':'),
            string_split(coalesce(samples[sample_no], ''), ':')
        ) IF p[1] NOT IN ('', '.') AND p[2] NOT IN ('', '.')
    ] AS pairs
    FROM records JOIN (
        SELECT file_id, unnest(samples) AS sample_name, generate_subscripts(samples, 1) AS sample_no
        FROM vcf_header_catalog
    ) USING (file_id)
)
