-- uses: members, newest, tokens
WITH counts AS (
    SELECT id, count(*) AS length, count(*) FILTER (term IN (SELECT term FROM trait_lexicon)) AS matched
    FROM tokens
    GROUP BY id
)
SELECT
    city, coalesce(lang, 'und') AS lang, count(*) AS n_statuses,
    coalesce(sum(length), 0)::BIGINT AS n_tokens, coalesce(sum(matched), 0)::BIGINT AS n_matched,
    count(*) FILTER (coalesce(matched, 0) = 0) AS n_unmatched_statuses, sum(matched) / sum(length) AS coverage
FROM members JOIN newest USING (screen_name) LEFT JOIN counts USING (id)
GROUP BY 1, 2
