-- uses: stored_statuses, members
WITH RECURSIVE replies AS (
    SELECT reply.screen_name AS replier, parent.screen_name AS author
    FROM stored_statuses AS reply JOIN stored_statuses AS parent ON parent.id = reply.in_reply_to_status_id
),
ties (voter, partner) AS MATERIALIZED (SELECT replier, author FROM replies UNION SELECT author, replier FROM replies),
placed (screen_name, city, round_no, n_votes) USING KEY (screen_name) AS (
    SELECT screen_name, city, 0, 0::BIGINT FROM members
    UNION ALL
    SELECT partner, first(city ORDER BY votes DESC, city), max(round_no) + 1, max(votes)
    FROM (
        SELECT partner, city, round_no, count(*) AS votes
        FROM placed JOIN ties ON voter = screen_name
        WHERE partner NOT IN (SELECT screen_name FROM recurring.placed)
        GROUP BY partner, city, round_no
    )
    GROUP BY partner
)
SELECT *
FROM (SELECT screen_name FROM statuses EXCEPT SELECT screen_name FROM members)
LEFT JOIN placed USING (screen_name)
