-- uses: live_admissions, user_lexicon_scores
WITH selected AS (
    SELECT *, least(count(*) OVER (PARTITION BY city_pos), 900) AS n_selected
    FROM live_admissions
    QUALIFY row_number() OVER (PARTITION BY city_pos ORDER BY seq) <= 900
)
SELECT city_pos, facet, city, n_selected, count(*) AS n, avg(score) AS mean, sum(score) / 1000 AS fixed_mean
FROM selected JOIN user_lexicon_scores USING (screen_name)
GROUP BY ALL
