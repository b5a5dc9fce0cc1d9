WITH ends AS (
    SELECT *, list_min([
        (abs(hit - nearest), (nearest - hit) * sign, nearest)
        FOR nearest IN [least(greatest(hit, e.lo), e.hi) FOR e IN exons]
    ])[3] AS pos
    FROM (SELECT *, unnest(list_distinct([first_hit, last_hit])) AS hit FROM allele_transcripts)
    WHERE reference != alternative AND first_hit >= tx_start AND last_hit <= tx_end
), places AS (
    SELECT pair_id, string_agg(
        concat(CASE side WHEN -1 THEN '-' WHEN 1 THEN '*' END, number,
            if(hit = pos, '', printf('%+d', (hit - pos) * sign))),
        '_' ORDER BY hit * sign
    ) AS place
    FROM ends JOIN exon_bases USING (release, gene_source, accession, pos) GROUP BY pair_id
)
SELECT file_id, line_no, allele_no, gene_source, accession,
    if(coding, 'c.', 'n.') || place || CASE
        WHEN var_type = 'snv' THEN change[1] || '>' WHEN change[2] = '' THEN 'del'
        WHEN change[1] = '' THEN 'ins' ELSE 'delins' END || change[2] AS hgvs_c
FROM (
    SELECT *, [
        if(sign < 0, reverse(translate(bases, 'ACGT', 'TGCA')), bases)
        FOR bases IN [x[if(reference[1] = alternative[1], 2, 1):] FOR x IN [reference, alternative]]
    ] AS change
    FROM record_transcripts
) LEFT JOIN places USING (pair_id)
