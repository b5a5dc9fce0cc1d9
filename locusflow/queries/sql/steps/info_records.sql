-- Records with INFO as maps from key to text, and to the integers among its listed values.
SELECT *, map(names, texts) AS info_text,
    map(names, [
        [TRY_CAST(regexp_extract(v, '^[+-]?[0-9]+$') AS INT) FOR v IN string_split(text, ',')]
        FOR text IN texts
    ]) AS info_ints,
    TRY_CAST(regexp_extract(info_text['END'], '^[+-]?[0-9]+$') AS BIGINT) AS info_end
FROM (
    SELECT *, list_distinct(keys) AS names,
        [entries[list_position(keys, name)][len(name) + 2:] FOR name IN names] AS texts
    FROM (
        SELECT *, list_reverse(string_split(coalesce(info, ''), ';')) AS entries,
            [split_part(entry, '=', 1) FOR entry IN entries] AS keys
        FROM records WHERE kind != 'small_variants' OR contains(info, 'END')
    )
)
