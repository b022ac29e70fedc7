-- uses: term_shares, current_scores
WITH population AS (
    SELECT screen_name, facet, score FROM current_scores SEMI JOIN term_shares USING (screen_name)
), shares AS (
    SELECT facet, term, score, coalesce(share, 0) AS share
    FROM (SELECT DISTINCT facet, term FROM population JOIN term_shares USING (screen_name))
    JOIN population USING (facet)
    LEFT JOIN term_shares USING (screen_name, term)
)
SELECT
    facet, term, count(*) AS n, count(*) FILTER (share > 0) AS n_using,
    CASE WHEN min(share) < max(share) AND min(score) < max(score) THEN corr(share, score) END AS correlation,
    count(weight) > 0 AS in_lexicon
FROM shares LEFT JOIN trait_lexicon USING (facet, term)
GROUP BY facet, term
