-- The effect of each pair in coding sequence, and for substitutions the change in its first codon.
WITH coding_pairs AS (
    SELECT * FROM allele_transcripts JOIN pair_regions USING (pair_id)
    WHERE list_contains(effects, 'coding_sequence_variant')
), codons AS (
    SELECT release, gene_source, accession, (number + 2) // 3 AS codon_no,
        list({pos: pos, base: base} ORDER BY number) AS bases, min(pos) AS lo, max(pos) AS hi
    FROM exon_bases WHERE side = 0 GROUP BY ALL
), touched AS (
    SELECT pair_id, codon_no, [
        if(regexp_full_match(codon, '[ACGT]{3}'), if(chrom = 'MT',
            'FFLLSSSSYY**CCWWLLLLPPPPHHQQRRRRIIMMTTTTNNKKSS**VVVVAAAADDEEGGGG',
            'FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG'
        )[16 * strpos('TCAG', codon[1]) + 4 * strpos('TCAG', codon[2])
            + strpos('TCAG', codon[3]) - 20], 'X')
        FOR codon IN [
            list_aggregate([b.base FOR b IN bases], 'string_agg', ''),
            list_aggregate([
                if(b.pos BETWEEN start AND "end",
                    translate(alternative[b.pos - start + 1], 'ACGT', if(sign < 0, 'TGCA', 'ACGT')),
                    b.base)
                FOR b IN bases
            ], 'string_agg', '')
        ]
    ] AS aa
    FROM coding_pairs JOIN codons USING (release, gene_source, accession)
    WHERE var_type != 'indel' AND lo <= "end" AND hi >= start
        AND len([b FOR b IN bases IF b.pos BETWEEN start AND "end"]) > 0
)
SELECT pair_id, arg_min(aa[1] || codon_no || aa[2], codon_no) AS change, CASE
    WHEN growth % 3 != 0 THEN 'frameshift_variant'
    WHEN growth > 0 THEN 'inframe_insertion'
    WHEN growth < 0 THEN 'inframe_deletion'
    WHEN bool_or('X' IN (aa[1], aa[2])) THEN 'coding_sequence_variant'
    WHEN bool_or(codon_no = 1 AND aa[1] != aa[2]) THEN 'start_lost'
    WHEN bool_or(aa[1] != '*' AND aa[2] = '*') THEN 'stop_gained'
    WHEN bool_or(aa[1] = '*' AND aa[2] != '*') THEN 'stop_lost'
    WHEN bool_or(aa[1] != aa[2]) THEN 'missense_variant'
    ELSE 'synonymous_variant' END AS effect
FROM (SELECT pair_id, len(alternative) - len(reference) AS growth FROM coding_pairs)
LEFT JOIN touched USING (pair_id) GROUP BY pair_id, growth
