-- All SVs with their survivor, found by taking each group's calls one at a time.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, sv_type IN ('BND', 'INS') AS is_point,
        row_number() OVER (PARTITION BY group_id ORDER BY file_rank, file_id, start, "end", sv_uuid)
            AS turn
    FROM (
        SELECT *, dense_rank() OVER (
            ORDER BY set_id, chromosome, sv_type, chromosome2, pe_orientation,
                if(n_files > 1, '', sv_uuid)
        ) AS group_id
        FROM svs JOIN (
            SELECT set_id, count(*) AS n_files
            FROM input_files JOIN genome_build_check USING (file_id)
            WHERE kind = 'sv' AND ok GROUP BY set_id
        ) USING (set_id)
    )
), walk(group_id, turn, survivor_uuid, survivors) AS (
    SELECT group_id, turn, sv_uuid, [{start: start, pos2: pos2, id: sv_uuid}] FROM queue
    WHERE turn = 1
    UNION ALL
    SELECT group_id, turn, coalesce(best.id, sv_uuid),
        survivors || if(best IS NULL, [{start: start, pos2: pos2, id: sv_uuid}], [])
    FROM (
        SELECT q.*, survivors, list_min([c FOR c IN [{
            distance: if(is_point,
                if(greatest(abs(k.start - start), abs(k.pos2 - pos2)) <= 100,
                    abs(k.start - start) + abs(k.pos2 - pos2), NULL),
                -(least(k.pos2, pos2) - greatest(k.start, start) + 1)
                    / (greatest(k.pos2 - k.start, pos2 - start) + 1)),
            start: k.start, pos2: k.pos2, id: k.id
        } FOR k IN survivors] IF c.distance <= if(is_point, 200, -0.75)]) AS best
        FROM walk JOIN queue AS q ON q.group_id = walk.group_id AND q.turn = walk.turn + 1
    )
)
SELECT *, survivor_uuid = sv_uuid AS kept FROM queue JOIN walk USING (group_id, turn)
