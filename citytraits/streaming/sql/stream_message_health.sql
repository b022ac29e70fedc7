-- uses: screened_messages
SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS n_messages,
    count(*) FILTER (reason = 'blank') AS n_blank,
    count(*) FILTER (reason = 'corrupt') AS n_corrupt,
    count(*) FILTER (reason IS NULL) AS n_valid,
    count(*) FILTER (reason NOT IN ('blank', 'corrupt')) AS n_other,
    count(*) FILTER (reason IS NULL AND (doc ->> '$.user.protected') = 'true') AS n_protected
FROM screened_messages
GROUP BY ALL
