-- uses: city_summary
SELECT city, facet, n, mean, avg(mean) OVER (PARTITION BY facet) AS all_cities_mean, mean - all_cities_mean AS diff
FROM city_summary
