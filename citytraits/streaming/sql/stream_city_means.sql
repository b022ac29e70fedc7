-- uses: city_summary
SELECT city, facet, n, total, mean FROM city_summary
