SELECT case_id, release, chrom, start, reference, alternative,
    greatest(gnomad_exomes_frequency, gnomad_genomes_frequency) AS gnomad_frequency, in_clinvar,
    list(sample_name ORDER BY sample_name) AS carriers
FROM cohort JOIN frequency_join USING (file_id, line_no, allele_no)
WHERE carrier AND (gnomad_frequency < 0.01 OR in_clinvar) GROUP BY ALL
