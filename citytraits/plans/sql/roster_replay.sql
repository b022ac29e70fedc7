-- Each step of the recursion is one box with the users that it admits.
-- uses: message_hits, box_turns
WITH RECURSIVE hits AS MATERIALIZED (
    SELECT message_hits.*, turn FROM message_hits JOIN box_turns USING (city_pos)
),
firsts AS MATERIALIZED (SELECT turn, screen_name, min(seq) AS seq FROM hits WHERE NOT protected GROUP BY ALL),
turns (turn, known, picks) AS (
    SELECT 0::BIGINT, []::VARCHAR[], []::STRUCT(seq BIGINT, screen_name VARCHAR)[]
    UNION ALL
    SELECT next.turn, next.known, (
        SELECT coalesce(list({seq: seq, screen_name: screen_name} ORDER BY seq)[:1000], [])
        FROM firsts
        WHERE firsts.turn = next.turn AND NOT list_contains(next.known, screen_name)
    )
    FROM (
        SELECT turn + 1 AS turn, known || [pick.screen_name FOR pick IN picks] AS known
        FROM turns
        WHERE turn < (SELECT count(*) FROM box_turns)
    ) AS next
),
spans AS (SELECT turn, CASE WHEN len(picks) = 1000 THEN picks[-1].seq END AS closes_at FROM turns),
observed AS (
    SELECT hits.*, row_number() OVER (ORDER BY turn, seq) AS number
    FROM hits JOIN spans USING (turn)
    WHERE coalesce(seq <= closes_at, true)
)
SELECT screen_name, number, city_pos, city, seq, concat_ws(',', number, city, screen_name) AS line
FROM observed JOIN (SELECT turn, unnest(picks).seq AS seq FROM turns) USING (turn, seq)
