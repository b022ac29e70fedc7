-- uses: member_scores
SELECT
    *,
    cume_dist() OVER (PARTITION BY city, facet ORDER BY score) AS city_percentile,
    cume_dist() OVER (PARTITION BY facet ORDER BY score) AS overall_percentile
FROM member_scores
