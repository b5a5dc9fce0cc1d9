SELECT h.genome_release AS release,
    regexp_replace(regexp_replace(chromosome, '^chr', ''), '^M$', 'MT') AS chrom,
    start_pos AS start, end_pos AS "end",
    arg_max(variation_name, (file_rank, file_id, line_no)) AS variation_name
FROM hgmd_rows AS h JOIN input_files USING (file_id)
WHERE kind = 'hgmd'
    AND string_split(header_lines[1], chr(9))
        = ['release', 'chromosome', 'start', 'end', 'bin', 'variation_name']
    AND h.genome_release || chromosome || start_pos || end_pos || variation_name IS NOT NULL
GROUP BY ALL
