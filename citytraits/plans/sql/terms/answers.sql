-- Each scoring answer once, with its JSON if the call succeeded and the body is well formed.
SELECT
    response_id, screen_name, scored_at AT TIME ZONE 'UTC' AS scored_at, http_code,
    CASE WHEN http_code = 200 AND json_valid(body) THEN body::JSON END AS doc
FROM (SELECT DISTINCT * FROM profile_responses)
