-- uses: member_scores, city_summary
WITH facets AS (
    SELECT
        facet, count(*) AS n_all, count(DISTINCT city) AS n_cities, any_value(overall) AS grand_mean,
        sum((mean - overall) ** 2) / (n_cities - 1) AS between_cities,
        sum((score - mean) ** 2) / (n_all - n_cities) AS within_cities,
        greatest((between_cities - within_cities) / ((n_all - avg(n)) / (n_cities - 1)), 0) AS signal
    FROM (SELECT *, avg(score) OVER (PARTITION BY facet) AS overall FROM member_scores)
    JOIN city_summary USING (city, facet)
    GROUP BY facet
    HAVING n_cities > 1 AND n_all > n_cities
)
SELECT
    city, facet, n, mean, if(signal = 0, 0, signal / (signal + within_cities / n)) AS trust,
    trust * mean + (1 - trust) * grand_mean AS shrunk_mean
FROM city_summary JOIN facets USING (facet)
