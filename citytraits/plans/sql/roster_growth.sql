-- uses: message_hits
WITH discoveries AS (
    SELECT arg_min(city_pos, seq) AS city_pos, date_trunc('hour', arg_min(received_at, seq)) AS hour_start
    FROM message_hits
    WHERE is_first AND NOT protected
    GROUP BY screen_name
)
SELECT
    city_pos, hour_start, count(*) AS n_new,
    (sum(count(*)) OVER (PARTITION BY city_pos ORDER BY hour_start))::BIGINT AS city_total,
    (sum(count(*)) OVER (ORDER BY hour_start))::BIGINT AS overall_total
FROM discoveries
GROUP BY city_pos, hour_start
