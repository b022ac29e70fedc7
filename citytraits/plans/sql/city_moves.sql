-- uses: post_hits
SELECT from_pos, city_pos AS to_pos, count(*) AS n_moves, count(DISTINCT screen_name) AS n_users
FROM (
    SELECT *, lag(city_pos) OVER (PARTITION BY screen_name ORDER BY seq) AS from_pos
    FROM post_hits
    WHERE is_first AND NOT protected
)
WHERE from_pos <> city_pos
GROUP BY ALL
