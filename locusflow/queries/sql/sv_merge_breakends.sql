SELECT set_id, sv_uuid, chromosome, start, chromosome2, pos2, sv_type, kept, survivor_uuid
FROM merged WHERE is_point
