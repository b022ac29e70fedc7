-- uses: members, current_all_scores
WITH deviations AS (
    SELECT
        *,
        avg(score) OVER in_city - avg(score) OVER (PARTITION BY facet) AS of_city,
        score - avg(score) OVER in_city AS of_user,
        min(score) OVER in_city < max(score) OVER in_city AS varies
    FROM members JOIN current_all_scores USING (screen_name)
    WINDOW in_city AS (PARTITION BY facet, city)
)
SELECT
    facet, count(*) AS n, count(DISTINCT city) AS n_cities,
    CASE WHEN min(score) < max(score) THEN sum(of_city ** 2) / sum(of_city ** 2 + of_user ** 2) END AS eta_squared,
    CASE WHEN n_cities > 1 AND bool_or(varies)
        THEN (sum(of_city ** 2) / (n_cities - 1)) / (sum(of_user ** 2) / (n - n_cities)) END AS f_stat
FROM deviations
GROUP BY facet
