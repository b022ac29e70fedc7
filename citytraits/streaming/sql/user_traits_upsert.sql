-- uses: usable_answers, current_answers, key_facets
SELECT screen_name, response_id, scored_at, list({facet: facet, score: score} ORDER BY facet) AS traits, n_versions
FROM current_answers
JOIN key_facets USING (response_id)
JOIN (SELECT screen_name, count(*) AS n_versions FROM usable_answers GROUP BY ALL) USING (screen_name)
GROUP BY ALL
