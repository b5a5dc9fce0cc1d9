SELECT set_id, sv_uuid, gene_source, accession, gene_id, [
    CASE
        WHEN covers AND sv_type = 'DEL' THEN 'transcript_ablation'
        WHEN covers AND sv_type = 'DUP' THEN 'transcript_amplification'
        WHEN in_exon THEN if(sv_type = 'DEL', 'exon_loss_variant', 'exon_variant')
        WHEN start <= tx_end AND "end" >= tx_start THEN 'intron_variant'
        WHEN ("end" < tx_start) = (sign > 0) THEN 'upstream_gene_variant'
        ELSE 'downstream_gene_variant' END,
    if(coding, 'coding_transcript_variant', 'non_coding_transcript_variant')
] AS effects
FROM (
    SELECT *, start <= tx_start AND "end" >= tx_end AS covers,
        len([e FOR e IN exons IF e.lo <= "end" AND e.hi >= start]) > 0 AS in_exon
    FROM svs JOIN transcripts USING (release)
    WHERE chrom = chromosome AND start <= tx_end + 5000 AND "end" >= tx_start - 5000
)
