-- uses: calls, answers
SELECT call_id, calls.screen_name, requested_at, response_id, scored_at, answers.http_code AS score_code
FROM calls
LEFT JOIN answers
    ON answers.screen_name = calls.screen_name
    AND scored_at BETWEEN requested_at AND requested_at + INTERVAL 900 SECOND
WHERE page_no = 2 AND calls.http_code = 200
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY scored_at, response_id) = 1
