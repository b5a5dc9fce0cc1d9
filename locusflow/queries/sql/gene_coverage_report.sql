WITH gene_bases AS (
    SELECT *, count(*) OVER (PARTITION BY release, gene_id) AS n_exon_bases, pos // 1000 AS block
    FROM (SELECT DISTINCT release, gene_id, chrom, pos FROM exon_bases
    WHERE gene_source = 'ensembl')
), depths AS (
    SELECT set_id, sample_name, gene_id, n_exon_bases, max(cv) AS cv
    FROM gene_bases JOIN (
        SELECT *, genome_release AS release,
            unnest(range(start // 1000, "end" // 1000 + 1)) AS block
        FROM coverage_scan JOIN input_files USING (file_id, set_id)
    ) USING (release, chrom, block)
    WHERE pos BETWEEN start AND "end"
    GROUP BY set_id, sample_name, gene_id, n_exon_bases, chrom, pos
)
SELECT set_id, sample_name, gene_id, n_exon_bases,
    count(*) AS n_measured, count(*) FILTER (cv < 0.7) AS n_low, avg(cv) AS mean_cv
FROM depths GROUP BY ALL
