-- The calls of each case's current set, with what the pedigree says about each sample.
SELECT *, zygosity IN ('het', 'hom_alt', 'hemi_alt') AS carrier,
    if(regexp_full_match(chrom, '[1-9]|1[0-9]|2[0-2]'),
        list_position(['hom_ref', 'het', 'hom_alt'], zygosity) - 1, NULL) AS autosomal_copies
FROM (
    SELECT case_id, max(set_id) AS set_id, arg_max(file_id, set_id) AS file_id
    FROM input_files JOIN genome_build_check USING (file_id)
    WHERE kind = 'small_variants' AND ok AND case_id IS NOT NULL GROUP BY case_id
)
JOIN file_alleles USING (file_id)
JOIN calls USING (file_id, line_no, allele_no)
LEFT JOIN pedigree_scan USING (set_id, sample_name)
