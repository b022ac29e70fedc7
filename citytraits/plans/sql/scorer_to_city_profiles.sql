-- With the dry-run scorer, for the cities of the gazetteer.
-- uses: batched_members, newest
WITH users AS (
    SELECT screen_name, city, place, count(id) AS n_items, coalesce(sum(length(text)), 0)::BIGINT AS chars
    FROM batched_members LEFT JOIN newest USING (screen_name)
    WHERE city IN (SELECT lower(trim(city, ' ')) FROM city_boxes)
    GROUP BY ALL
), facets(facet, factor, digit) AS (
    VALUES ('Openness_f3', 1, 3), ('Conscientiousness_f2', 2, 2), ('Extraversion_f5', 3, 5),
        ('Agreeableness_f1', 4, 1), ('Neuroticism_f4', 5, 4)
)
SELECT
    city, facet, count(*) AS n_members, count(*) FILTER (n_items IN (1, 2)) AS n_failed, count(score) AS n,
    avg(score) AS mean, coalesce(sum(score) FILTER (place <= 900), 0) / 1000 AS fixed_mean
FROM (SELECT *, CASE WHEN n_items >= 3 THEN (chars * factor + digit) % 101 / 100 END AS score FROM users, facets)
GROUP BY city, facet
HAVING n > 0
