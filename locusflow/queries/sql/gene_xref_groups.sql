WITH RECURSIVE links AS (
    SELECT DISTINCT genome_release AS release, unnest([gene_id, alt_gene_id]) AS id,
        unnest([alt_gene_id, gene_id]) AS other, unnest([true, false]) AS own
    FROM transcript_exons
), reach(release, gene_id, id) AS (
    SELECT release, id, id FROM links WHERE id IS NOT NULL
    UNION
    SELECT release, gene_id, other FROM reach JOIN links USING (release, id) WHERE other IS NOT NULL
)
SELECT release, gene_id, min(id) AS group_id, count(DISTINCT id) AS group_size,
    bool_or(own AND id = gene_id) AS has_transcripts, group_size > 2 AS ambiguous
FROM reach JOIN links USING (release, id) GROUP BY release, gene_id
