SELECT a.set_id, a.sv_uuid, a.case_id, release, chromosome, a.start, a."end", sv_type,
    count(DISTINCT b.case_id) - 1 AS n_other_cases
FROM merged AS a JOIN merged AS b USING (release, chromosome, sv_type)
WHERE a.kept AND b.kept AND NOT a.is_point AND a.case_id IS NOT NULL
    AND least(a."end", b."end") - greatest(a.start, b.start) + 1
        >= 0.75 * (greatest(a."end" - a.start, b."end" - b.start) + 1)
GROUP BY ALL
