-- uses: city_summary
SELECT * FROM city_summary
