-- Each exon position with its base along the strand, its "side" of the coding span (-1 before, 0
-- within, 1 after) and its "number" on that side.
SELECT release, gene_source, accession, gene_id, chrom, pos, side,
    if(sign < 0, translate(coalesce(base, 'N'), 'ACGT', 'TGCA'), coalesce(base, 'N')) AS base,
    pos * sign AS along,
    row_number() OVER (
        PARTITION BY release, gene_source, accession, side ORDER BY pos * sign * if(side < 0, -1, 1)
    ) AS number
FROM (
    SELECT *, if(coding, sign * ((pos > cds_end)::INT - (pos < cds_start)::INT), NULL) AS side
    FROM (SELECT *, unnest(flatten([range(e.lo, e.hi + 1) FOR e IN exons])) AS pos FROM transcripts)
) LEFT JOIN genome_bases USING (release, chrom, pos)
