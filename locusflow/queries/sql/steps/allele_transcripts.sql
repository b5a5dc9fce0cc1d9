-- Each different allele with each transcript near it, and the span of its affected bases.
SELECT row_number() OVER () AS pair_id, *,
    start <= tx_end AND "end" >= tx_start AS inside,
    list_min([greatest(0, e.lo - "end", start - e.hi) FOR e IN exons]) AS exon_dist,
    start + (reference[1] = alternative[1] AND len(reference) > 1)::INT AS first_hit,
    "end" + (reference[1] = alternative[1] AND len(reference) = 1)::INT AS last_hit
FROM (SELECT DISTINCT * EXCLUDE (file_id, line_no, allele_no) FROM normalize_alleles)
JOIN transcripts USING (release, chrom)
WHERE start <= tx_end + 5000 AND "end" >= tx_start - 5000
