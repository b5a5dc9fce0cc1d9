WITH ranked AS (
    SELECT pair_id, [
        'frameshift_variant', 'stop_gained', 'stop_lost', 'start_lost', 'splice_acceptor_variant',
        'splice_donor_variant', 'missense_variant', 'inframe_insertion', 'inframe_deletion',
        'splice_region_variant', 'synonymous_variant', 'coding_sequence_variant',
        'coding_transcript_intron_variant', '5_prime_UTR_exon_variant', '3_prime_UTR_exon_variant',
        '5_prime_UTR_intron_variant', '3_prime_UTR_intron_variant',
        'non_coding_transcript_exon_variant', 'non_coding_transcript_intron_variant',
        'upstream_gene_variant', 'downstream_gene_variant'
    ] AS ranking,
    [if(term = 'coding_sequence_variant', effect, term) FOR term IN effects] AS terms,
    [term FOR term IN ranking IF list_contains(terms, term)] AS by_rank,
    list_position(ranking, by_rank[1]) AS severity
    FROM pair_regions LEFT JOIN pair_codons USING (pair_id)
)
SELECT file_id, line_no, allele_no, gene_source, gene_id, accession, severity,
    by_rank AS effects, exon_dist
FROM record_transcripts JOIN ranked USING (pair_id)
QUALIFY row_number() OVER (
    PARTITION BY file_id, line_no, allele_no, gene_source, gene_id
    ORDER BY severity, exon_dist, accession
) = 1
