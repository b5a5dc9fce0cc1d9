SELECT case_id, set_id, release, chrom, start, reference, alternative,
    sample_name, gt, ad, dp, gq, zygosity
FROM cohort
