SELECT file_id, line_no, allele_no, gene_source, accession, CASE
    WHEN NOT (coding AND inside) THEN NULL
    WHEN effect IN ('missense_variant', 'stop_gained') THEN 'p.' || change
    WHEN effect = 'stop_lost' THEN 'p.' || change || 'ext*?'
    WHEN effect = 'start_lost' THEN 'p.0?'
    WHEN effect = 'coding_sequence_variant' THEN 'p.?'
    WHEN in_intron AND effects::VARCHAR LIKE '%splice%' THEN 'p.?'
    ELSE 'p.=' END AS hgvs_p
FROM record_transcripts JOIN pair_regions USING (pair_id) LEFT JOIN pair_codons USING (pair_id)
WHERE var_type = 'snv' AND reference != alternative
