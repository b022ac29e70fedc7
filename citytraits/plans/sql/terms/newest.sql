-- Each user's newest 400 statuses.
-- uses: stored_statuses
SELECT *, row_number() OVER (PARTITION BY screen_name ORDER BY id DESC) AS recency
FROM stored_statuses
QUALIFY recency <= 400
