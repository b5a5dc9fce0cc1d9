SELECT file_id, line_no, allele_no, gene_source, best.accession, best.gene_id, best.exon_dist
FROM (
    SELECT file_id, line_no, allele_no, gene_source, min({
        exon_dist: greatest(tx_start - "end", start - tx_end), accession: accession,
        gene_id: gene_id
    }) AS best
    FROM normalize_alleles JOIN transcripts USING (release, chrom) GROUP BY ALL
)
WHERE best.exon_dist > 5000
