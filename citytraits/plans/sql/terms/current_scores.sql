-- The key facets of each user's current answer.
-- uses: current_answers, key_facets
SELECT screen_name, trait, facet, score FROM current_answers JOIN key_facets USING (response_id)
