-- The lexicon score of every user with a token, for every facet.
-- uses: term_shares, newest
SELECT screen_name, facet, n_statuses, oldest_id, n_tokens::BIGINT AS n_tokens, coalesce(score, 0) AS score
FROM (
    SELECT screen_name, n_tokens, unnest((SELECT list(DISTINCT facet) FROM trait_lexicon)) AS facet
    FROM (SELECT DISTINCT screen_name, n_tokens FROM term_shares)
)
JOIN (SELECT screen_name, count(*) AS n_statuses, min(id) AS oldest_id FROM newest GROUP BY ALL) USING (screen_name)
LEFT JOIN (
    SELECT screen_name, facet, sum(weight * share) AS score
    FROM term_shares JOIN trait_lexicon USING (term)
    GROUP BY ALL
) USING (screen_name, facet)
