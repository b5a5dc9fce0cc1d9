WITH compared AS (
    SELECT file_id, bool_or(coalesce(base, 'N') = 'N') AS unknown, bool_and(base = stated) AS agrees
    FROM (
        SELECT file_id, line_no, release, bare AS chrom,
            unnest(range(pos, pos + len(ref_allele))) AS pos,
            unnest(string_split(upper(ref_allele), '')) AS stated
        FROM records WHERE kind = 'small_variants'
    ) LEFT JOIN genome_bases USING (release, chrom, pos)
    GROUP BY file_id, line_no
)
SELECT file_id,
    count(*) FILTER (NOT unknown AND agrees) AS n_match,
    count(*) FILTER (NOT unknown AND NOT agrees) AS n_mismatch,
    count(*) FILTER (unknown) AS n_unknown,
    n_mismatch / nullif(n_match + n_mismatch, 0) AS mismatch_rate
FROM input_files LEFT JOIN compared USING (file_id)
WHERE kind = 'small_variants' GROUP BY file_id
