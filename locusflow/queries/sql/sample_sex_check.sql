SELECT case_id, sample_name, n_carried, het_share,
    CASE WHEN n_carried < 5 THEN 'unknown' WHEN het_share < 0.2 THEN 'male' ELSE 'female'
        END AS inferred_sex,
    declared_sex, list_sort([inferred_sex, declared_sex]) = ['female', 'male'] AS conflict
FROM (
    SELECT case_id, sample_name, coalesce(sex, 'unknown') AS declared_sex,
        count(x_from) FILTER (carrier AND chrom = 'X') AS n_carried,
        count(x_from) FILTER (zygosity = 'het' AND chrom = 'X') / nullif(n_carried, 0) AS het_share
    FROM cohort LEFT JOIN x_specific ON release = x_release AND start BETWEEN x_from AND x_to
    GROUP BY case_id, sample_name, sex
)
