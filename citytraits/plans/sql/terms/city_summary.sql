-- Each city's statistics of each key facet.
-- uses: member_scores
SELECT
    city, facet, count(*) AS n, sum(score) AS total, avg(score) AS mean, stddev_samp(score) AS stddev,
    min(score) AS min_score, max(score) AS max_score
FROM member_scores
GROUP BY ALL
