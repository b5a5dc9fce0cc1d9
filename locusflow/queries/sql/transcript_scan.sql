SELECT * EXCLUDE (sign, exons)
FROM transcripts JOIN (
    SELECT release, gene_source, accession, count(*) FILTER (side = 0) AS cds_length,
        string_agg(base, '' ORDER BY along) AS spliced
    FROM exon_bases GROUP BY ALL
) USING (release, gene_source, accession)
