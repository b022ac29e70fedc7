-- uses: members, last_calls, current_answers
SELECT
    screen_name, city, number,
    CASE
        WHEN n_calls IS NULL THEN 'new'
        WHEN last_code = 429 THEN 'rate_limited'
        WHEN last_code = 200 THEN 'unscored'
        ELSE 'error'
    END AS reason,
    row_number() OVER (PARTITION BY city ORDER BY number, screen_name) AS place,
    (place - 1) // 150 AS batch
FROM members LEFT JOIN last_calls USING (screen_name)
WHERE last_code IS DISTINCT FROM 404 AND screen_name NOT IN (SELECT screen_name FROM current_answers)
