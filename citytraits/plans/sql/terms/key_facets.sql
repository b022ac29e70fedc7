-- The key facets of each answer.
-- uses: facet_nodes
SELECT response_id, trait, facet, score
FROM facet_nodes
WHERE (trait, place) IN (
    ('Openness', 3), ('Conscientiousness', 2), ('Extraversion', 5), ('Agreeableness', 1), ('Neuroticism', 4)
)
QUALIFY row_number() OVER (PARTITION BY response_id, facet ORDER BY slot DESC) = 1
