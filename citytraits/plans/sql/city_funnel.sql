-- uses: members, last_calls, current_answers
SELECT
    city, count(*) AS n_members, count(n_calls) AS n_called,
    count(*) FILTER (last_code = 429) AS n_rate_limited,
    count(*) FILTER (last_code = 404) AS n_not_found,
    count(n_calls) FILTER (coalesce(last_code, 0) NOT IN (200, 404, 429)) AS n_error,
    count(*) FILTER (screen_name IN (SELECT screen_name FROM statuses)) AS n_with_statuses,
    count(response_id) AS n_scored,
    count(response_id) / count(*) AS scored_share
FROM members LEFT JOIN last_calls USING (screen_name) LEFT JOIN current_answers USING (screen_name)
GROUP BY city
