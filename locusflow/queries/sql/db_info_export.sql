SELECT genome_release AS genomebuild, db_name, if(db_name = 'tool', '1.0.0', release) AS release,
    (row_number() OVER (PARTITION BY genome_release ORDER BY db_name))::INT AS row_no
FROM release_info_upsert
