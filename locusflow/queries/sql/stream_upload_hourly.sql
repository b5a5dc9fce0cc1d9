SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_lines,
    count(*) FILTER (verdict = 'ok') AS n_ok,
    count(*) FILTER (starts_with(verdict, 'bad_')) AS n_bad,
    n_bad / nullif(n_ok + n_bad, 0) AS bad_share
FROM upload_fields GROUP BY hour_start
