-- With the dry-run scorer.
-- uses: members, newest
WITH documents AS (
    SELECT screen_name, city, count(*)::INTEGER AS n_items, coalesce(sum(length(text)), 0)::BIGINT AS chars
    FROM members JOIN newest USING (screen_name)
    GROUP BY ALL
)
SELECT
    screen_name, city, n_items, if(n_items < 3, 'error', 'ok') AS outcome,
    CASE WHEN n_items >= 3 THEN [
        {facet: 'Openness_f3', score: (chars + 3) % 101 / 100},
        {facet: 'Conscientiousness_f2', score: (chars * 2 + 2) % 101 / 100},
        {facet: 'Extraversion_f5', score: (chars * 3 + 5) % 101 / 100},
        {facet: 'Agreeableness_f1', score: (chars * 4 + 1) % 101 / 100},
        {facet: 'Neuroticism_f4', score: (chars * 5 + 4) % 101 / 100}
    ] END AS traits
FROM documents
