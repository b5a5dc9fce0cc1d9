SELECT * FROM stream_frequency_upsert
UNION ALL BY NAME SELECT 'clinvar_var' AS table_name, * FROM clinvar_import
UNION ALL BY NAME SELECT 'hgmd_locus' AS table_name, '' AS ref, '' AS alt, * FROM hgmd_import
