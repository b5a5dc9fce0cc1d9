SELECT * FROM stream_frequency_upsert WHERE table_name LIKE 'gnomad%'
