-- uses: calls
SELECT
    call_id, app, requested_at, http_code,
    count(*) OVER (PARTITION BY app ORDER BY epoch_us(requested_at) RANGE 899999999 PRECEDING) AS n_in_window,
    n_in_window > 300 AS over_limit,
    http_code IS NOT DISTINCT FROM 429 AS refused
FROM calls
