SELECT file_id, line_no, allele_no, is_mate, set_id, chromosome, start, "end", sv_type,
    count(*) OVER (PARTITION BY set_id, survivor_uuid) - 1 AS n_absorbed
FROM merged QUALIFY kept
