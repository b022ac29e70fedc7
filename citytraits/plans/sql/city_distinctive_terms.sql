-- uses: members, tokens
WITH used AS (SELECT DISTINCT city, screen_name, term FROM members JOIN tokens USING (screen_name)),
writers AS (SELECT city, count(DISTINCT screen_name) AS n_writers FROM used GROUP BY city),
cells AS (
    SELECT
        city, term, count(*) AS n_city_users,
        (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS n_other_users,
        n_city_users + 0.5::DOUBLE AS a,
        n_writers - n_city_users + 0.5::DOUBLE AS b,
        n_other_users + 0.5::DOUBLE AS c,
        (SELECT sum(n_writers) FROM writers) - n_writers - n_other_users + 0.5::DOUBLE AS d
    FROM used JOIN writers USING (city)
    GROUP BY city, term, n_writers
)
SELECT
    city, term, (row_number() OVER (PARTITION BY city ORDER BY z_score DESC, term))::INTEGER AS place,
    n_city_users, n_other_users, z_score
FROM (SELECT *, round(ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d), 9) AS z_score FROM cells)
QUALIFY place <= 20
