-- Each busy cell takes over the lowest label among its neighbors until no label changes.
-- uses: posts, post_hits
WITH RECURSIVE located AS MATERIALIZED (
    SELECT
        floor(lon * 100)::INTEGER AS x, floor(lat * 100)::INTEGER AS y, screen_name,
        seq IN (SELECT seq FROM post_hits) AS covered
    FROM posts
    WHERE abs(lon) <= 180 AND abs(lat) <= 90
),
steps AS (SELECT step // 3 - 1 AS dx, step % 3 - 1 AS dy FROM range(9) AS nine (step)),
busy AS (SELECT x, y FROM located GROUP BY ALL HAVING count(DISTINCT screen_name) >= 3),
labels (x, y, label) USING KEY (x, y) AS (
    SELECT x, y, [x, y] FROM busy
    UNION ALL
    SELECT near.x, near.y, min(labels.label)
    FROM labels, steps, recurring.labels AS near
    WHERE near.x = labels.x + dx AND near.y = labels.y + dy AND labels.label < near.label
    GROUP BY near.x, near.y
)
SELECT
    label[1] AS cell_x, label[2] AS cell_y, count(DISTINCT (x, y)) AS n_cells, count(*) AS n_posts,
    count(DISTINCT screen_name) AS n_users, min(x) / 100 AS west, min(y) / 100 AS south,
    (max(x) + 1) / 100 AS east, (max(y) + 1) / 100 AS north, NOT bool_or(covered) AS uncovered
FROM located JOIN labels USING (x, y)
GROUP BY label
