-- uses: message_hits
SELECT
    city_pos, time_bucket(INTERVAL 15 MINUTE, created_at) AS window_start, count(DISTINCT id) AS n_posts,
    count(DISTINCT screen_name) FILTER (NOT protected) AS n_public_users
FROM message_hits
WHERE id IS NOT NULL AND created_at BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY ALL
