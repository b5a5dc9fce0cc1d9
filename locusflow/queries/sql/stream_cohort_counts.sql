SELECT release, chrom, start, reference, alternative, count(*) AS n_files,
    sum(num_het)::BIGINT AS num_het, sum(num_hom_alt)::BIGINT AS num_hom_alt,
    sum(num_hemi_alt)::BIGINT AS num_hemi_alt
FROM file_alleles JOIN genotype_counts USING (file_id, line_no, allele_no) GROUP BY ALL
