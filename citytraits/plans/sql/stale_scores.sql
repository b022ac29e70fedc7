-- uses: current_answers, stored_statuses, page_statuses
SELECT screen_name, response_id, scored_at, count(DISTINCT id) AS n_new, max(id) AS newest_id
FROM (
    SELECT id, screen_name, created_at FROM stored_statuses
    UNION ALL
    SELECT id, screen_name, created_at FROM page_statuses
)
JOIN current_answers USING (screen_name)
WHERE created_at > scored_at
GROUP BY ALL
