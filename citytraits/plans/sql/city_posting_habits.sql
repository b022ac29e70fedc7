-- uses: members, stored_statuses
WITH users AS (
    SELECT city, screen_name, count(*) AS n, count(in_reply_to_status_id) / count(*) AS replies
    FROM members JOIN stored_statuses USING (screen_name)
    GROUP BY ALL
),
peaks AS (
    SELECT city, hour(created_at)::INTEGER AS peak_hour
    FROM members JOIN stored_statuses USING (screen_name)
    GROUP BY city, peak_hour
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(DISTINCT screen_name) DESC, peak_hour) = 1
)
SELECT
    city, count(*) AS n_users, sum(n)::BIGINT AS n_statuses, median(n) AS median_statuses,
    avg(replies) AS reply_share, peak_hour
FROM users JOIN peaks USING (city)
GROUP BY ALL
