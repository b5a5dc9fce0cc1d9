SELECT release, chrom, start, reference, alternative,
    count(*) FILTER (zygosity = 'het') AS num_het,
    count(*) FILTER (zygosity = 'hom_alt') AS num_hom_alt,
    count(*) FILTER (zygosity = 'hemi_alt') AS num_hemi_alt,
    num_het + 2 * num_hom_alt + num_hemi_alt AS allele_count,
    count(DISTINCT case_id) AS n_cases, n_cases / n_all AS case_frequency
FROM cohort
JOIN (SELECT release, count(DISTINCT case_id) AS n_all FROM cohort GROUP BY release) USING (release)
WHERE carrier GROUP BY release, chrom, start, reference, alternative, n_all
