SELECT release, table_name, chrom, count(start) AS n_rows, n_rows > 0 AS ok
FROM (
    SELECT *, unnest([n::VARCHAR FOR n IN range(1, 23)] || ['X', 'Y']) AS chrom
    FROM (VALUES
        ('GRCh37', 'exac_var'), ('GRCh37', 'thousand_genomes_var'),
        ('GRCh37', 'gnomad_exome_var'), ('GRCh37', 'gnomad_genome_var'),
        ('GRCh38', 'gnomad_exome_var'), ('GRCh38', 'gnomad_genome_var')
    ) AS expected(release, table_name)
) LEFT JOIN stream_frequency_upsert USING (release, table_name, chrom)
WHERE (release, table_name, chrom) != ('GRCh37', 'gnomad_genome_var', 'Y')
GROUP BY release, table_name, chrom
