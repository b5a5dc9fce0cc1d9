WITH events AS (
    SELECT set_id, sv_type, list(DISTINCT caller) AS callers
    FROM merged JOIN caller_detect USING (file_id) GROUP BY set_id, survivor_uuid, sv_type
), ran AS (
    SELECT DISTINCT set_id, caller AS caller_b
    FROM caller_detect JOIN input_files USING (file_id) JOIN genome_build_check USING (file_id)
    WHERE ok
)
SELECT caller_a, caller_b, sv_type, count(*) AS n_called,
    count(*) FILTER (list_contains(callers, caller_b)) AS n_confirmed,
    n_confirmed / n_called AS confirmed_share
FROM (SELECT *, unnest(callers) AS caller_a FROM events) JOIN ran USING (set_id)
WHERE caller_a != caller_b GROUP BY caller_a, caller_b, sv_type
