-- uses: answers, key_facets
SELECT response_id, facet, screen_name, trait, score FROM answers JOIN key_facets USING (response_id)
