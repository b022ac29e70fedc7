-- Each call once.
SELECT DISTINCT * REPLACE (requested_at AT TIME ZONE 'UTC' AS requested_at) FROM fetch_log
