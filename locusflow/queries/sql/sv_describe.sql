SELECT file_id, line_no, allele_no, set_id, bare AS chromosome, pos AS start,
    CASE sv_type WHEN 'BND' THEN pos WHEN 'INS' THEN coalesce(info_end, pos) ELSE info_end
        END AS "end",
    sv_type, alt,
    if(sv_type = 'BND',
        regexp_replace(regexp_replace(target.contig, '^chr', ''), '^M$', 'MT'), bare)
            AS chromosome2,
    if(sv_type = 'BND', TRY_CAST(target.pos AS BIGINT), "end") AS pos2,
    CASE WHEN sv_type != 'BND' THEN MAP {'DEL': '3to5', 'DUP': '5to3', 'INV': '3to3'}[sv_type]
        WHEN contains(alt, '[') THEN '3to5' WHEN alt[1] = ']' THEN '5to3' ELSE '3to3'
        END AS pe_orientation,
    coalesce(info_ints['CIPOS'][1], 0) AS start_ci_left,
    coalesce(info_ints['CIPOS'][2], 0) AS start_ci_right,
    coalesce(info_ints['CIEND'][1], 0) AS end_ci_left,
    coalesce(info_ints['CIEND'][2], 0) AS end_ci_right,
    carriers[1] AS affected_carriers,
    carriers[2] AS background_carriers,
    carriers[3] AS unaffected_carriers
FROM (
    SELECT *, if(alt LIKE '<%>', split_part(alt[2:-2], ':', 1), info_text['SVTYPE']) AS sv_type, [
        coalesce(TRY_CAST(regexp_extract(info_text[who || '_CARRIERS'], '^[+-]?[0-9]+$') AS INT), 0)
        FOR who IN ['AFFECTED', 'BACKGROUND', 'UNAFFECTED']
    ] AS carriers
    FROM sv_alleles JOIN sv_filter USING (file_id, line_no) WHERE verdict = 'kept'
)
WHERE (sv_type IN ('DEL', 'DUP', 'INV', 'INS', 'CNV') OR sv_type = 'BND' AND is_breakend)
    AND "end" >= start
