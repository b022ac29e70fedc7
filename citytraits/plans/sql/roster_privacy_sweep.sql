-- uses: members, posts, last_calls
SELECT
    screen_name, city,
    CASE WHEN protected THEN 'remove_protected' WHEN last_code = 404 THEN 'remove_gone' ELSE 'keep' END AS verdict
FROM members
LEFT JOIN (SELECT screen_name, arg_max(protected, seq) AS protected FROM posts GROUP BY ALL) USING (screen_name)
LEFT JOIN last_calls USING (screen_name)
