SELECT case_id, release, chrom, start, reference, alternative,
    count(*) FILTER (affected)::INT AS n_affected,
    count(*) FILTER (NOT affected AND zygosity = 'het')::INT AS n_unaffected_het, max_frequency
FROM cohort JOIN max_frequencies USING (file_id, line_no, allele_no)
WHERE max_frequency < 0.01 GROUP BY ALL
HAVING n_affected > 0 AND bool_and(affected = (zygosity LIKE '%alt'))
