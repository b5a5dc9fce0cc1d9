SELECT file_id, line_no, allele_no, gene_source, accession, effects
FROM record_transcripts JOIN pair_regions USING (pair_id)
