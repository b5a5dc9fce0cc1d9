SELECT case_id, sample_name, gene_id,
    count(DISTINCT (line_no, allele_no)) AS n_alleles, count(DISTINCT sv_uuid) AS n_deletion_calls
FROM cohort
JOIN qualifying USING (file_id, line_no, allele_no)
JOIN (
    SELECT set_id, sample_name, gene_id, sv_uuid
    FROM svs JOIN sv_evidence USING (file_id, line_no, allele_no)
    JOIN sv_effects USING (set_id, sv_uuid)
    WHERE gene_source = 'ensembl' AND contains(gt, '1')
        AND effects[1] IN ('transcript_ablation', 'exon_loss_variant')
) USING (set_id, sample_name, gene_id)
WHERE carrier GROUP BY ALL
