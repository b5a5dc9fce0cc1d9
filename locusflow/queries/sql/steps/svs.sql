-- All SVs and mates with their IDs and their file's particulars.
SELECT bnd_mates.*, case_id, file_rank, genome_release AS release,
    printf('00000000-0000-0000-0000-%012x', row_number() OVER (
        PARTITION BY set_id ORDER BY file_rank, file_id, line_no, is_mate, allele_no
    ) - 1) AS sv_uuid
FROM bnd_mates JOIN input_files USING (file_id, set_id)
