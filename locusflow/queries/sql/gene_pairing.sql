WITH RECURSIVE names AS (
    SELECT file_id, line_no, allele_no, gene_source, unnest([gene_id, alt_gene_id]) AS id, {
        by_xref: unnest([false, true]), severity: severity, exon_dist: exon_dist,
        accession: accession, gene_id: gene_id, alt_gene_id: alt_gene_id
    } AS hit
    FROM worst_effect_per_gene
    JOIN genome_build_check USING (file_id)
    JOIN transcripts USING (release, gene_source, accession, gene_id)
), visits AS MATERIALIZED (
    SELECT file_id, line_no, allele_no, id,
        row_number() OVER (PARTITION BY file_id, line_no, allele_no ORDER BY id) AS turn,
        min(hit) FILTER (gene_source = 'refseq') AS r, min(hit)
            FILTER (gene_source = 'ensembl') AS e
    FROM names WHERE id IS NOT NULL GROUP BY file_id, line_no, allele_no, id
), walk AS (
    SELECT *, false AS skipped, [r.gene_id, r.alt_gene_id, e.gene_id, e.alt_gene_id] AS done
    FROM visits WHERE turn = 1
    UNION ALL
    SELECT v.*, list_contains(done, v.id), done || if(list_contains(done, v.id), [],
        [v.r.gene_id, v.r.alt_gene_id, v.e.gene_id, v.e.alt_gene_id])
    FROM walk JOIN visits AS v USING (file_id, line_no, allele_no) WHERE v.turn = walk.turn + 1
), paired AS (
    SELECT file_id, line_no, allele_no, id,
        r.gene_id AS refseq_gene_id, r.accession AS refseq_transcript_id,
        e.gene_id AS ensembl_gene_id, e.accession AS ensembl_transcript_id
    FROM walk WHERE NOT skipped
    UNION ALL
    SELECT file_id, line_no, allele_no, '__intergenic__',
        max(gene_id) FILTER (gene_source = 'refseq'), max(accession)
            FILTER (gene_source = 'refseq'),
        max(gene_id) FILTER (gene_source = 'ensembl'), max(accession)
            FILTER (gene_source = 'ensembl')
    FROM nearest_transcript_join GROUP BY file_id, line_no, allele_no
)
SELECT file_id, line_no, allele_no, coalesce(id, '__none__') AS gene_key,
    refseq_gene_id, refseq_transcript_id, ensembl_gene_id, ensembl_transcript_id
FROM normalize_alleles LEFT JOIN paired USING (file_id, line_no, allele_no)
