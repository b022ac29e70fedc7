-- uses: calls
SELECT
    app, time_bucket(INTERVAL 5 MINUTE, requested_at) - to_minutes(back) AS window_start, count(*) AS n_calls,
    count(*) FILTER (http_code = 429) AS n_rate_limited, count(*) FILTER (http_code IS NULL) AS n_timeouts,
    count(*) > 300 AS alert
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM calls)
GROUP BY ALL
