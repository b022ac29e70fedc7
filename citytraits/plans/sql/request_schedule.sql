-- uses: batched_members, box_turns
WITH cities AS (
    SELECT lower(trim(city, ' ')) AS city, min(city_pos) AS city_pos, min(turn) - 1 AS earlier
    FROM box_turns
    GROUP BY 1
)
SELECT
    city, batch, city_pos, batch + 6 * earlier AS window_no, 915 * (batch + 6 * earlier) AS offset_s,
    count(*) AS n_users, 2 * count(*) AS n_calls, list(screen_name ORDER BY place) AS screen_names
FROM batched_members JOIN cities USING (city)
WHERE batch < 6
GROUP BY ALL
