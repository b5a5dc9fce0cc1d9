SELECT case_id, sample_a, sample_b, count(x + y) AS n_alleles,
    count(*) FILTER (x = 1 AND y = 1) AS n_both_het, count(*) FILTER (abs(x - y) = 2) AS n_opposite,
    (n_both_het - 2 * n_opposite) / nullif(sum((x = 1)::INT + (y = 1)::INT), 0) AS kinship
FROM (
    SELECT case_id, a.sample_name AS sample_a, b.sample_name AS sample_b,
        a.autosomal_copies AS x, b.autosomal_copies AS y
    FROM cohort AS a JOIN cohort AS b USING (case_id, line_no, allele_no)
    WHERE a.sample_name < b.sample_name
)
GROUP BY case_id, sample_a, sample_b
