-- uses: batched_members, last_calls, current_scores
SELECT
    city, facet, n_selected, count(*) AS n, sum(score) AS total, avg(score) AS mean, sum(score) / 1000 AS fixed_mean
FROM (SELECT *, count(*) OVER (PARTITION BY city) AS n_selected FROM batched_members WHERE batch < 6)
JOIN last_calls USING (screen_name)
JOIN current_scores USING (screen_name)
WHERE last_code = 200
GROUP BY ALL
