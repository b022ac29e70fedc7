-- uses: usable_answers, key_facets
SELECT
    facet, count(*) AS n_pairs, count(DISTINCT screen_name) AS n_users,
    avg(abs(score - earlier)) AS mean_abs_change, nullif(corr(earlier, score), 'NaN'::DOUBLE) AS correlation
FROM (
    SELECT *, lag(score) OVER (PARTITION BY screen_name, facet ORDER BY scored_at, response_id) AS earlier
    FROM usable_answers JOIN key_facets USING (response_id)
)
WHERE earlier IS NOT NULL
GROUP BY facet
