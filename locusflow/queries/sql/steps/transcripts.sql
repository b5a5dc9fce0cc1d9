-- One row per transcript; "sign" is -1 on the minus strand.
SELECT genome_release AS release, gene_source, accession,
    min(gene_id) AS gene_id, min(alt_gene_id) AS alt_gene_id,
    min(regexp_replace(regexp_replace(chrom, '^chr', ''), '^M$', 'MT')) AS chrom,
    min(strand) AS strand, min(exon_start) AS tx_start, max(exon_end) AS tx_end,
    min(cds_start) AS cds_start, min(cds_end) AS cds_end,
    count(DISTINCT exon_start)::INT AS n_exons,
    min(cds_start) + min(cds_end) IS NOT NULL AS coding,
    if(min(strand) = '-', -1, 1) AS sign,
    list_sort(list(DISTINCT {lo: exon_start, hi: exon_end})) AS exons
FROM transcript_exons GROUP BY genome_release, gene_source, accession
