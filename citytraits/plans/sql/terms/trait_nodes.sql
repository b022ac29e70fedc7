-- The trait nodes of each answer.
-- uses: answers
SELECT response_id, slot, node ->> '$.id' AS trait, node
FROM (
    SELECT response_id, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS slot
    FROM (SELECT *, json_extract(doc, '$.tree.children[0].children[0].children[*]')[:5] AS nodes FROM answers)
)
WHERE trait IN ('Openness', 'Conscientiousness', 'Extraversion', 'Agreeableness', 'Neuroticism')
