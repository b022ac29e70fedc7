-- uses: post_hits
WITH stays AS (
    SELECT screen_name, city_pos, count(DISTINCT received_at::DATE) AS n_days, count(*) AS n_posts, min(seq) AS seq
    FROM post_hits
    WHERE is_first AND NOT protected
    GROUP BY ALL
)
SELECT
    screen_name, city_pos AS home_pos, n_days, n_posts, count(*) OVER of_user AS n_cities,
    arg_min(city_pos, seq) OVER of_user AS first_pos, first_pos <> home_pos AS seen_away_first
FROM stays
WINDOW of_user AS (PARTITION BY screen_name)
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY n_days DESC, n_posts DESC, city_pos) = 1
