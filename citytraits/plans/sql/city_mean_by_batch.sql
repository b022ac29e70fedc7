-- uses: batched_members, current_scores
SELECT
    city, facet, batch, count(*) AS n_batch, avg(score) AS batch_mean,
    (sum(count(*)) OVER so_far)::BIGINT AS n_so_far, sum(sum(score)) OVER so_far / n_so_far AS mean_so_far
FROM batched_members JOIN current_scores USING (screen_name)
GROUP BY city, facet, batch
WINDOW so_far AS (PARTITION BY city, facet ORDER BY batch)
