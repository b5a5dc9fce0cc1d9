SELECT file_id, line_no, allele_no, gene_source, accession, gene_id, inside, exon_dist
FROM record_transcripts
