-- uses: answers, trait_nodes, key_facets
SELECT
    response_id, screen_name,
    CASE
        WHEN http_code IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
        WHEN response_id NOT IN (SELECT response_id FROM trait_nodes) THEN 'no_traits'
        ELSE 'incomplete'
    END AS reason,
    coalesce(len(given), 0)::INTEGER AS n_facets,
    [
        trait FOR trait IN ['Agreeableness', 'Conscientiousness', 'Extraversion', 'Neuroticism', 'Openness']
        IF NOT coalesce(list_contains(given, trait), false)
    ] AS missing_traits
FROM answers LEFT JOIN (SELECT response_id, list(trait) AS given FROM key_facets GROUP BY ALL) USING (response_id)
WHERE len(missing_traits) > 0
