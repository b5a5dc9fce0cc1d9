SELECT release, chrom, tile_no, string_agg(coalesce(base, 'N'), '' ORDER BY pos) AS bases,
    count(base)::INT AS n_present
FROM (
    SELECT *, unnest(range(tile_no * 1000 + 1, tile_no * 1000 + 1001)) AS pos
    FROM (SELECT DISTINCT release, chrom, (pos - 1) // 1000 AS tile_no FROM genome_bases)
) LEFT JOIN genome_bases USING (release, chrom, pos)
GROUP BY ALL
