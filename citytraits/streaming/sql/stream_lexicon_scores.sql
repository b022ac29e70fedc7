-- uses: user_lexicon_scores
SELECT screen_name, facet, n_statuses, oldest_id, score FROM user_lexicon_scores
