SELECT spans.*, [
    level[2] + ((start - 1) >> level[1]) FOR level IN levels
    IF (start - 1) >> level[1] = (greatest(start, "end") - 1) >> level[1]
][1]::INT AS bin
FROM (
    SELECT 'small_variants' AS kind, file_id, line_no, allele_no, start, "end"
    FROM normalize_alleles
    UNION ALL SELECT 'sv', file_id, line_no, allele_no, start, "end" FROM sv_describe
) AS spans JOIN bin_levels ON true
