-- uses: post_hits
SELECT
    city_pos, city,
    west BETWEEN -180 AND east AND east <= 180 AND south BETWEEN -90 AND north AND north <= 90 AS well_formed,
    count(seq) AS n_posts,
    count(*) FILTER (n_boxes = 1) AS n_exclusive,
    count(DISTINCT screen_name) FILTER (NOT protected) AS n_public_users,
    count(DISTINCT screen_name) FILTER (NOT protected) >= 1000 AS can_fill
FROM city_boxes
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY seq) AS n_boxes FROM post_hits) USING (city_pos, city)
GROUP BY ALL
