-- The Ensembl genes that each rare allele damages.
SELECT file_id, line_no, allele_no, gene_id
FROM worst_effect_per_gene JOIN max_frequencies USING (file_id, line_no, allele_no)
WHERE gene_source = 'ensembl' AND severity <= 9 AND max_frequency < 0.01
