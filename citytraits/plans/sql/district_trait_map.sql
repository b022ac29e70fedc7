-- uses: district_hits, current_scores
SELECT district_id, facet, city_pos, count(*) AS n, avg(score) AS mean
FROM (SELECT DISTINCT district_id, city_pos, screen_name FROM district_hits WHERE NOT protected)
JOIN current_scores USING (screen_name)
GROUP BY ALL
