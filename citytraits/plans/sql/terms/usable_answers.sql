-- The answers with a key facet.
-- uses: answers, key_facets
SELECT response_id, screen_name, scored_at FROM answers WHERE response_id IN (SELECT response_id FROM key_facets)
