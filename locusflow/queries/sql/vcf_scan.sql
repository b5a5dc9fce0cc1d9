SELECT * EXCLUDE (line_no, sent_at) FROM upload_sites
