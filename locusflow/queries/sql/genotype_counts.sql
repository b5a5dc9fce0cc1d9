SELECT file_id, line_no, allele_no,
    count(*) FILTER (zygosity = 'hom_alt')::INT AS num_hom_alt,
    count(*) FILTER (zygosity = 'hom_ref')::INT AS num_hom_ref,
    count(*) FILTER (zygosity = 'het')::INT AS num_het,
    count(*) FILTER (zygosity = 'hemi_alt')::INT AS num_hemi_alt,
    count(*) FILTER (zygosity = 'hemi_ref')::INT AS num_hemi_ref
FROM allele_split LEFT JOIN calls USING (file_id, line_no, allele_no) GROUP BY ALL
