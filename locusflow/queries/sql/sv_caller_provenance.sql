SELECT set_id, sv_uuid, chromosome, start, "end", sv_type, callers, n_absorbed
FROM merged JOIN (
    SELECT set_id, sv_uuid, list(label ORDER BY turn) AS callers, sum(n)::BIGINT - 1 AS n_absorbed
    FROM (
        SELECT set_id, survivor_uuid AS sv_uuid, label, min(turn) AS turn, count(*) AS n
        FROM merged JOIN caller_label USING (file_id) GROUP BY set_id, survivor_uuid, label
    )
    GROUP BY set_id, sv_uuid
) USING (set_id, sv_uuid)
