SELECT file_id, line_no, allele_no, false AS is_mate, * EXCLUDE (file_id, line_no, allele_no)
FROM sv_describe
UNION ALL
SELECT file_id, line_no, allele_no, true, s.set_id, chromosome2, pos2, pos2, sv_type,
    replace(mirror, '@', chromosome || ':' || start), chromosome, start, orientation,
    end_ci_left, end_ci_right, start_ci_left, start_ci_right,
    affected_carriers, background_carriers, unaffected_carriers
FROM sv_describe AS s
JOIN info_records USING (file_id, line_no)
JOIN (VALUES
    ('%[', ']@]N', '5to3'), (']%', 'N[@[', '3to5'), ('%]', 'N]@]', '3to3'), ('[%', '[@[N', '3to5')
) AS forms(form, mirror, orientation) ON alt LIKE form
WHERE sv_type = 'BND' AND allele_no = 1 AND starts_with(info_text['SVMETHOD'], 'EMBL.DELLYv')
