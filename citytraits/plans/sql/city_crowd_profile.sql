-- uses: post_hits, usable_answers, key_facets
WITH arrivals AS (
    SELECT city_pos, received_at::DATE AS post_day, screen_name, min(received_at) AS arrived_at
    FROM post_hits
    WHERE NOT protected
    GROUP BY ALL
),
known AS (
    SELECT city_pos, post_day, screen_name, last(response_id ORDER BY scored_at, response_id) AS response_id
    FROM arrivals JOIN usable_answers USING (screen_name)
    WHERE scored_at <= arrived_at
    GROUP BY ALL
)
SELECT city_pos, post_day, facet, count(*) AS n, avg(score) AS mean
FROM known JOIN key_facets USING (response_id)
GROUP BY ALL
