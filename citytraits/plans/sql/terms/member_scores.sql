-- The members' current key facets.
-- uses: members, current_scores
SELECT screen_name, facet, city, score FROM members JOIN current_scores USING (screen_name)
