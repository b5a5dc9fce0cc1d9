SELECT file_id, line_no, allele_no, gene_source, accession, effect
FROM record_transcripts JOIN pair_codons USING (pair_id)
