-- The well-formed uploaded lines with typed fields.
SELECT upload_id, line_no, sent_at,
    row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS record_no,
    f[1] AS chrom, f[2]::BIGINT AS pos, given[3] AS vcf_id, f[4] AS ref,
    coalesce(string_split(given[5], ','), []) AS alts,
    TRY_CAST(given[6] AS DOUBLE) AS qual,
    coalesce(string_split(given[7], ';'), []) AS filters,
    (
        SELECT coalesce(list(entry ORDER BY name), [])
        FROM (
            SELECT split_part(entry, '=', 1) AS name, arg_max(entry, place) AS entry
            FROM unnest(string_split(given[8], ';')) WITH ORDINALITY AS entries(entry, place)
            WHERE entry != '' GROUP BY name
        )
    ) AS info,
    coalesce(string_split(given[9], ':'), []) AS format_keys,
    f[10:] AS samples
FROM (
    SELECT *, [if(x IN ('', '.'), NULL, x) FOR x IN f] AS given
    FROM upload_fields WHERE verdict = 'ok'
)
