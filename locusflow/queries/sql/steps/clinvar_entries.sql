-- The usable rows of ClinVar files with the expected header.
SELECT c.genome_release AS release,
    regexp_replace(regexp_replace(chromosome, '^chr', ''), '^M$', 'MT') AS chrom,
    start_pos AS start, end_pos AS "end", reference, alternative,
    (file_rank, file_id, line_no) AS input_order, received_at
FROM clinvar_rows AS c JOIN input_files USING (file_id)
WHERE kind = 'clinvar'
    AND string_split(header_lines[1], chr(9))[:7]
        = ['release', 'chromosome', 'start', 'end', 'bin', 'reference', 'alternative']
    AND c.genome_release || chromosome || start_pos || end_pos IS NOT NULL
    AND len(reference) < 1000 AND len(alternative) < 1000
