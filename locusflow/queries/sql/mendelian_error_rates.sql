SELECT case_id, sample_name, father, mother, count(possible) AS n_tested,
    count(*) FILTER (NOT possible) AS n_errors, n_errors / nullif(n_tested, 0) AS error_rate
FROM (
    SELECT *, if(autosomal_copies + f.autosomal_copies + m.autosomal_copies IS NULL, NULL,
        autosomal_copies BETWEEN floor(f.autosomal_copies / 2) + floor(m.autosomal_copies / 2)
            AND ceil(f.autosomal_copies / 2) + ceil(m.autosomal_copies / 2)) AS possible
    FROM trios
)
GROUP BY case_id, sample_name, father, mother
