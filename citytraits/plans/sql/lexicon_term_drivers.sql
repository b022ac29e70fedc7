-- uses: members, term_shares
WITH shares AS (
    SELECT *, count(DISTINCT screen_name) OVER (PARTITION BY city) AS city_size
    FROM members JOIN term_shares USING (screen_name)
)
SELECT city, facet, term, count(*) AS n_users, sum(weight * share / city_size) AS contribution
FROM shares JOIN trait_lexicon USING (term)
GROUP BY ALL
