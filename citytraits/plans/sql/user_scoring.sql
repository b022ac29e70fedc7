-- uses: members, user_lexicon_scores
SELECT screen_name, facet, city, n_statuses, n_tokens, score FROM members JOIN user_lexicon_scores USING (screen_name)
