SELECT * EXCLUDE (table_name) FROM stream_frequency_upsert WHERE table_name = 'exac_var'
