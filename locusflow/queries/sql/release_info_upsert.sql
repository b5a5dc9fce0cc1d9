SELECT genome_release, split_part(entry, ':', 1) AS db_name,
    arg_max(split_part(entry, ':', 2), entry_no) AS release
FROM release_entries
WHERE regexp_matches(entry, '^[^:]+:[^:]') GROUP BY genome_release, db_name
