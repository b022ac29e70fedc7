-- uses: city_summary
SELECT a.city AS city_a, b.city AS city_b, count(*) AS n_facets, sqrt(sum((a.mean - b.mean) ** 2)) AS distance
FROM city_summary AS a JOIN city_summary AS b USING (facet)
WHERE a.city < b.city
GROUP BY ALL
