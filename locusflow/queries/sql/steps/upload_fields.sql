-- Each uploaded line once, cut at tabs, with its verdict.
SELECT *, CASE
    WHEN text = '' THEN 'blank'
    WHEN text LIKE '#%' THEN 'header'
    WHEN len(f) < 8 THEN 'bad_columns'
    WHEN f[1] IN ('', '.') THEN 'bad_chrom'
    WHEN NOT regexp_full_match(f[2], '[0-9]{1,9}') THEN 'bad_pos'
    WHEN NOT regexp_full_match(f[4], '[ACGTNacgtn]+') THEN 'bad_ref'
    WHEN f[6] != '.' AND NOT (
        regexp_full_match(f[6], '[-+0-9.eE]+')
        AND coalesce(isfinite(TRY_CAST(f[6] AS DOUBLE)), false)
    ) THEN 'bad_qual'
    ELSE 'ok' END AS verdict
FROM (
    SELECT DISTINCT upload_id, line_no, sent_at,
        regexp_replace(coalesce(line_text, ''), '\r$', '') AS text,
        if(text = '', [], string_split(text, chr(9))) AS f
    FROM upload_lines
)
