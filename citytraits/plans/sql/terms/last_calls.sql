-- Each called user's last call.
-- uses: calls
SELECT screen_name, http_code AS last_code, count(*) OVER (PARTITION BY screen_name) AS n_calls
FROM calls
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY requested_at DESC, call_id DESC) = 1
