-- uses: stored_statuses, members
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT reply.id, reply.screen_name, city, parent.id AS parent_id
    FROM stored_statuses AS reply
    LEFT JOIN members USING (screen_name)
    LEFT JOIN stored_statuses AS parent ON parent.id = reply.in_reply_to_status_id AND parent.id < reply.id
),
threads (root_id, root_city, id, screen_name, city, depth) AS (
    SELECT id, city, id, screen_name, city, 0::BIGINT FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT root_id, root_city, linked.id, linked.screen_name, linked.city, depth + 1
    FROM threads JOIN linked ON linked.parent_id = threads.id
)
SELECT
    root_id, root_city AS city, count(*) AS n_statuses, count(DISTINCT screen_name) AS n_users,
    max(depth) AS max_depth, count(*) FILTER (threads.city = root_city) AS n_local
FROM threads
GROUP BY root_id, root_city
HAVING count(*) > 1
