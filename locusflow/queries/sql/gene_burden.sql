SELECT release, gene_id,
    count(DISTINCT (chrom, start, reference, alternative)) AS n_alleles,
    count(DISTINCT case_id) AS n_cases,
    count(DISTINCT (case_id, sample_name)) FILTER (affected) AS n_affected,
    count(DISTINCT (case_id, sample_name)) FILTER (NOT affected) AS n_unaffected
FROM cohort JOIN qualifying USING (file_id, line_no, allele_no) WHERE carrier GROUP BY ALL
