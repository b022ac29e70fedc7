-- uses: district_hits
SELECT
    district_id, district, city_pos, count(seq) AS n_posts, count(DISTINCT screen_name) AS n_users,
    count(*) FILTER (n_districts > 1) AS n_shared
FROM districts
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY seq) AS n_districts FROM district_hits) USING (district_id, city_pos)
GROUP BY ALL
