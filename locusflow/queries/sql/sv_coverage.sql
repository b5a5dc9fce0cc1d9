WITH weighted AS (
    SELECT s.file_id, s.line_no, s.allele_no, c.sample_name, t.file_id IS NOT NULL AS tracked, cv,
        mq,
        (least(s."end", w."end") - greatest(s.start, w.start) + 1) / (w."end" - w.start + 1)
            AS weight
    FROM sv_describe AS s
    JOIN info_records AS r USING (file_id, line_no)
    JOIN sample_cells AS c USING (file_id, line_no)
    LEFT JOIN tracks AS t ON t.set_id = s.set_id AND t.sample_name = c.sample_name
    LEFT JOIN coverage_scan AS w ON w.file_id = t.file_id AND w.chrom = s.chromosome
        AND w.start <= s."end" AND w."end" >= s.start
    WHERE info_text['SVTYPE'][:3] IN ('CNV', 'DEL', 'DUP')
)
SELECT file_id, line_no, allele_no, sample_name,
    if(tracked, count(cv), NULL) AS n_windows,
    if(tracked, coalesce(sum(weight * cv) / sum(weight), 0), NULL) AS anc,
    if(tracked, coalesce(floor(sum(weight * mq) / sum(weight) + 0.5 + 1e-10), 0), NULL)::INT AS amq
FROM weighted GROUP BY file_id, line_no, allele_no, sample_name, tracked
