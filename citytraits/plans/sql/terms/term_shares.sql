-- Each term's share of the tokens in a user's newest statuses.
-- uses: tokens, newest
SELECT screen_name, term, sum(count(*)) OVER (PARTITION BY screen_name) AS n_tokens, count(*) / n_tokens AS share
FROM tokens
WHERE id IN (SELECT id FROM newest)
GROUP BY screen_name, term
