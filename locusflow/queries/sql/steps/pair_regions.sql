-- The terms of every affected base of each pair.
WITH bases AS (
    SELECT *, unnest(range(first_hit, last_hit + 1)) AS pos, [
        {lo: exons[i].hi + 1, hi: exons[i + 1].lo - 1, reach: [exons[i].lo, exons[i + 1].hi]}
        FOR i IN range(1, n_exons) IF exons[i].hi + 1 < exons[i + 1].lo
    ] AS introns
    FROM allele_transcripts
), placed AS (
    SELECT *, if(intron IS NULL, 'exon', 'intron') AS part,
        if(sign > 0, pos - intron.lo, intron.hi - pos) + 1 AS from_first,
        if(sign > 0, intron.hi - pos, pos - intron.lo) + 1 AS from_last
    FROM (SELECT *, [i FOR i IN introns IF pos BETWEEN i.lo AND i.hi][1] AS intron FROM bases)
)
SELECT pair_id, bool_or(part = 'intron') AS in_intron, list_sort(list_distinct(flatten(list([
    CASE
        WHEN pos NOT BETWEEN tx_start AND tx_end
            THEN if((pos < tx_start) = (sign > 0), 'upstream', 'downstream') || '_gene_variant'
        WHEN NOT coding THEN 'non_coding_transcript_' || part || '_variant'
        WHEN pos NOT BETWEEN cds_start AND cds_end
            THEN if((pos < cds_start) = (sign > 0), '5', '3') || '_prime_UTR_' || part || '_variant'
        WHEN part = 'exon' THEN 'coding_sequence_variant'
        ELSE 'coding_transcript_intron_variant' END,
    if(from_first <= 2, 'splice_donor_variant', NULL),
    if(from_last <= 2, 'splice_acceptor_variant', NULL),
    if(from_first BETWEEN 3 AND 8 OR from_last BETWEEN 3 AND 8 OR part = 'exon' AND len([
        i FOR i IN introns
        IF pos BETWEEN greatest(i.lo - 3, i.reach[1]) AND least(i.hi + 3, i.reach[2])
    ]) > 0, 'splice_region_variant', NULL)
])))) AS effects
FROM placed GROUP BY pair_id
