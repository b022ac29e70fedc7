-- uses: city_summary
WITH samples AS (
    SELECT *, stddev ** 2 / n AS error, (n - 1) * stddev ** 2 AS squares FROM city_summary WHERE n > 1
)
SELECT
    a.city AS city_a, b.city AS city_b, facet, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
    round((a.mean - b.mean) / sqrt(nullif(a.error + b.error, 0)), 9) AS t_stat,
    round((a.error + b.error) ** 2 / nullif(a.error ** 2 / (a.n - 1) + b.error ** 2 / (b.n - 1), 0), 9) AS dof,
    round((a.mean - b.mean) / sqrt(nullif(a.squares + b.squares, 0) / (a.n + b.n - 2)), 9) AS effect_size
FROM samples AS a JOIN samples AS b USING (facet)
WHERE a.city < b.city
