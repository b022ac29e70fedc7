-- uses: members, usable_answers, key_facets
WITH latest AS (
    SELECT *, date_trunc('week', scored_at)::DATE AS week_start
    FROM usable_answers
    QUALIFY row_number() OVER (PARTITION BY screen_name, week_start ORDER BY scored_at DESC, response_id DESC) = 1
),
weeks AS (
    SELECT city, facet, week_start, count(*) AS n, avg(score) AS mean
    FROM latest JOIN members USING (screen_name) JOIN key_facets USING (response_id)
    GROUP BY ALL
)
SELECT *
FROM weeks
LEFT JOIN (
    SELECT city, facet, week_start + 7 AS week_start, mean AS previous_mean FROM weeks
) USING (city, facet, week_start)
