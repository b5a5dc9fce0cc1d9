SELECT upload_id, line_no, verdict, len(f)::INT AS n_fields FROM upload_fields
