-- The members with their place and batch in their city.
-- uses: members
SELECT *, (place - 1) // 150 AS batch
FROM (
    SELECT screen_name, city, number, row_number() OVER (PARTITION BY city ORDER BY number, screen_name) AS place
    FROM members
)
