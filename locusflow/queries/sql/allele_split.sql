SELECT file_id, line_no, allele_no, release,
    if(build = 'HG19', regexp_replace(spelling, '^chr', ''), spelling) AS chromosome,
    list_position([n::VARCHAR FOR n IN range(1, 23)] || ['X', 'Y', 'MT'], chrom) AS chromosome_no,
    pos, raw_ref AS reference, raw_alt AS alternative
FROM raw_alleles JOIN genome_build_check USING (file_id, release)
WHERE ok AND regexp_full_match(spelling, '(chr)?([0-9]+|X|Y|M|MT)')
