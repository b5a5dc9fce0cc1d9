SELECT file_id, line_no, allele_no, release, chrom, start, "end", reference, alternative,
    CASE WHEN len(reference) != len(alternative) THEN 'indel'
        WHEN len(reference) = 1 THEN 'snv' ELSE 'mnv' END AS var_type
FROM normalized SEMI JOIN allele_split USING (file_id, line_no, allele_no)
