-- uses: stored_statuses
SELECT
    screen_name, page_no, count(*) AS n_statuses, max(id) AS newest_id, min(id) AS oldest_id,
    min(id) - 1 AS next_max_id, page_no = max(page_no) OVER (PARTITION BY screen_name) AS is_last
FROM (
    SELECT *, (row_number() OVER (PARTITION BY screen_name ORDER BY id DESC) - 1) // 200 + 1 AS page_no
    FROM stored_statuses
)
GROUP BY screen_name, page_no
