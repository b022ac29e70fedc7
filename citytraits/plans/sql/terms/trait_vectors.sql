-- The five key facet scores, in trait order, of the users who have all of them.
-- uses: current_scores
SELECT
    screen_name,
    list(score ORDER BY list_position(
        ['Openness', 'Conscientiousness', 'Extraversion', 'Agreeableness', 'Neuroticism'], trait
    )) AS vector
FROM current_scores
GROUP BY screen_name
HAVING count(DISTINCT trait) = 5
