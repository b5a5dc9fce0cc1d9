SELECT set_id, sv_uuid, chromosome, start, "end", sv_type, kept, survivor_uuid
FROM merged WHERE NOT is_point
