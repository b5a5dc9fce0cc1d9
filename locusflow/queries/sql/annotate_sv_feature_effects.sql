WITH hits AS (
    SELECT case_id, set_id, sv_uuid, gene_source,
        if(gene_source = 'refseq', coalesce(alt_gene_id, gene_id), gene_id) AS gene_key, {
            severity: list_position([
                'transcript_ablation', 'transcript_amplification', 'exon_loss_variant',
                'exon_variant', 'intron_variant', 'upstream_gene_variant', 'downstream_gene_variant'
            ], effects[1]),
            accession: accession, gene_id: gene_id, coding: coding, effects: effects
        } AS hit
    FROM merged
    JOIN sv_effects USING (set_id, sv_uuid)
    JOIN transcripts USING (release, gene_source, accession, gene_id)
    WHERE kept
), genes AS (
    SELECT case_id, set_id, sv_uuid, gene_key,
        min(hit) FILTER (gene_source = 'refseq') AS r, min(hit)
            FILTER (gene_source = 'ensembl') AS e
    FROM hits GROUP BY ALL
), per_sv AS (
    SELECT set_id, sv_uuid, min(r) AS only_r, min(e) AS only_e,
        min(gene_key) FILTER (r IS NOT NULL) AS first_r, min(gene_key)
            FILTER (e IS NOT NULL) AS first_e,
        count(r) = 1 AND count(e) > 0 AS r_joins, count(e) = 1 AND count(r) > 1 AS e_joins
    FROM genes GROUP BY ALL
), paired AS (
    SELECT case_id, set_id, sv_uuid, gene_key,
        if(r_joins AND gene_key = first_e, only_r, r) AS r,
        if(e_joins AND gene_key = first_r, only_e, e) AS e
    FROM genes JOIN per_sv USING (set_id, sv_uuid)
    WHERE NOT (r_joins AND genes.e IS NULL OR e_joins AND genes.r IS NULL)
)
SELECT case_id, set_id, sv_uuid,
    r.gene_id AS refseq_gene_id, r.accession AS refseq_transcript_id,
    coalesce(r.coding, false) AS refseq_transcript_coding, coalesce(r.effects, []) AS refseq_effect,
    e.gene_id AS ensembl_gene_id, e.accession AS ensembl_transcript_id,
    coalesce(e.coding, false) AS ensembl_transcript_coding,
    coalesce(e.effects, []) AS ensembl_effect,
    gene_key
FROM paired
