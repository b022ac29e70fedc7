-- uses: calls
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY screen_name ORDER BY requested_at, call_id) AS place FROM calls
),
failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY screen_name ORDER BY place) AS run
    FROM numbered
    WHERE coalesce(http_code, 0) NOT IN (200, 404)
),
runs AS (
    SELECT
        arg_min(call_id, place) AS first_call_id, screen_name, min(requested_at) AS started_at,
        count(*) AS n_failures, count(*) FILTER (http_code = 429) AS n_rate_limited, max(place) + 1 AS place
    FROM failures
    GROUP BY screen_name, run
)
SELECT
    runs.* EXCLUDE (place), requested_at AS ended_at,
    CASE http_code WHEN 200 THEN 'recovered' WHEN 404 THEN 'not_found' ELSE 'open' END AS ending
FROM runs LEFT JOIN numbered USING (screen_name, place)
