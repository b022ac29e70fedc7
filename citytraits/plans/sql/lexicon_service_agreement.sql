-- uses: user_lexicon_scores, current_scores
SELECT
    facet, count(*) AS n, avg(ours.score) AS lexicon_mean, avg(theirs.score) AS service_mean,
    nullif(corr(ours.score, theirs.score), 'NaN'::DOUBLE) AS correlation
FROM user_lexicon_scores AS ours JOIN current_scores AS theirs USING (screen_name, facet)
GROUP BY facet
