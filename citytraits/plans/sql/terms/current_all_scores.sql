-- All facets of each user's current answer.
-- uses: current_answers, facet_nodes
SELECT screen_name, facet, score
FROM current_answers JOIN facet_nodes USING (response_id)
QUALIFY row_number() OVER (PARTITION BY response_id, facet ORDER BY slot DESC, place DESC) = 1
