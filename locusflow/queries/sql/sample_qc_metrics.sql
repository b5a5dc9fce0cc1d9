SELECT case_id, sample_name,
    count(*) FILTER (zygosity = 'het') AS n_het,
    count(*) FILTER (zygosity = 'hom_alt') AS n_hom_alt,
    count(*) FILTER (zygosity = 'hemi_alt') AS n_hemi_alt,
    count(*) FILTER (zygosity = 'none') AS n_uncounted,
    count(*) FILTER (carrier AND var_type = 'snv') AS n_snv,
    count(*) FILTER (carrier AND var_type = 'indel') AS n_indel,
    count(*) FILTER (carrier AND change IN ('AG', 'CT'))
        / nullif(count(*) FILTER (carrier AND change IN ('AC', 'AT', 'CG', 'GT')), 0) AS ts_tv,
    avg(dp) FILTER (carrier) AS mean_dp
FROM (SELECT *, least(reference, alternative) || greatest(reference, alternative) AS change
FROM cohort)
GROUP BY ALL
