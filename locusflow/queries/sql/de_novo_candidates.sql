SELECT case_id, sample_name, release, chrom, start, reference, alternative, gt, ad, dp
FROM trios
WHERE zygosity IN ('het', 'hemi_alt')
    AND f.zygosity LIKE '%ref' AND m.zygosity LIKE '%ref' AND f.ad = 0 AND m.ad = 0
    AND least(dp, f.dp, m.dp) >= 10 AND least(gq, f.gq, m.gq) >= 20
