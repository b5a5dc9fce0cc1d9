SELECT file_id, line_no, allele_no, is_mate, set_id, sv_uuid FROM svs
