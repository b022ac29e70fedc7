-- uses: members, current_answers, trait_nodes
WITH traits AS (
    SELECT response_id, trait, arg_max(node ->> '$.percentage', slot)::DOUBLE AS score
    FROM trait_nodes
    WHERE json_type(node, '$.percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY ALL
)
SELECT
    city, count(DISTINCT screen_name) AS n_users,
    avg(score) FILTER (trait = 'Openness') AS openness,
    avg(score) FILTER (trait = 'Conscientiousness') AS conscientiousness,
    avg(score) FILTER (trait = 'Extraversion') AS extraversion,
    avg(score) FILTER (trait = 'Agreeableness') AS agreeableness,
    avg(score) FILTER (trait = 'Neuroticism') AS neuroticism
FROM members JOIN current_answers USING (screen_name) LEFT JOIN traits USING (response_id)
GROUP BY city
