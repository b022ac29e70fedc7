-- uses: members, current_scores, trait_vectors
WITH gaps AS (
    SELECT screen_name, city, score - avg(score) OVER (PARTITION BY city, trait) AS gap
    FROM members JOIN trait_vectors USING (screen_name) JOIN current_scores USING (screen_name)
)
SELECT
    screen_name, city, (row_number() OVER (PARTITION BY city ORDER BY distance, screen_name))::INTEGER AS place,
    distance
FROM (SELECT screen_name, city, round(sqrt(sum(gap * gap)), 9) AS distance FROM gaps GROUP BY ALL)
QUALIFY place <= 5
