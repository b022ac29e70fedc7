-- The live collector. Each step of the recursion is one box: when it opens, whom it admits, when it closes.
-- uses: message_hits, box_turns
WITH RECURSIVE hits AS MATERIALIZED (
    SELECT message_hits.*, turn FROM message_hits JOIN box_turns USING (city_pos)
),
turns (turn, opens_after, known, picks) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::VARCHAR[], []::STRUCT(seq BIGINT, screen_name VARCHAR)[]
    UNION ALL
    SELECT next.turn, next.opens_after, next.known, (
        SELECT coalesce(list({seq: seq, screen_name: screen_name} ORDER BY seq)[:1000], [])
        FROM (
            SELECT screen_name, min(seq) AS seq
            FROM hits
            WHERE hits.turn = next.turn AND NOT protected AND coalesce(seq > next.opens_after, true)
                AND NOT list_contains(next.known, screen_name)
            GROUP BY screen_name
        )
    )
    FROM (
        SELECT
            turn + 1 AS turn, picks[-1].seq AS opens_after,
            known || [pick.screen_name FOR pick IN picks] AS known
        FROM turns
        WHERE turn = 0 OR len(picks) = 1000
    ) AS next
),
spans AS (
    SELECT turn, opens_after, CASE WHEN len(picks) = 1000 THEN picks[-1].seq END AS closes_at FROM turns
),
observed AS (
    SELECT hits.*, row_number() OVER (ORDER BY seq) AS number
    FROM hits JOIN spans USING (turn)
    WHERE coalesce(seq > opens_after, true) AND coalesce(seq <= closes_at, true)
)
SELECT screen_name, number, city_pos, city, seq, concat_ws(',', number, city, screen_name) AS line
FROM observed
WHERE seq IN (SELECT unnest(picks).seq FROM turns)
