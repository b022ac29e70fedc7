-- uses: members, last_calls
SELECT
    screen_name, city, coalesce(n_calls, 0) AS n_calls, last_code,
    CASE
        WHEN last_calls.n_calls IS NULL THEN 'pending'
        WHEN last_code = 429 THEN 'rate_limited'
        WHEN last_code = 404 THEN 'not_found'
        WHEN last_code = 200 AND screen_name IN (SELECT screen_name FROM statuses) THEN 'ok'
        WHEN last_code = 200 THEN 'empty'
        ELSE 'error'
    END AS outcome
FROM members LEFT JOIN last_calls USING (screen_name)
