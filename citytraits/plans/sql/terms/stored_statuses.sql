-- Each stored status once.
SELECT DISTINCT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM statuses
