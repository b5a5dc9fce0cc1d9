SELECT case_id, sample_name, gene_id,
    count(*) FILTER (f.carrier AND m.zygosity LIKE '%ref') AS n_paternal,
    count(*) FILTER (m.carrier AND f.zygosity LIKE '%ref') AS n_maternal
FROM trios JOIN qualifying USING (file_id, line_no, allele_no)
WHERE zygosity = 'het' GROUP BY ALL HAVING n_paternal > 0 AND n_maternal > 0
