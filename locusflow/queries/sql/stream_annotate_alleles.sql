SELECT normalize_alleles.* EXCLUDE ("end", var_type),
    genotype_counts.* EXCLUDE (file_id, line_no, allele_no),
    in_clinvar, exac_frequency, thousand_genomes_frequency,
    gnomad_exomes_frequency, gnomad_genomes_frequency
FROM normalize_alleles
JOIN genotype_counts USING (file_id, line_no, allele_no)
JOIN frequency_join USING (file_id, line_no, allele_no)
