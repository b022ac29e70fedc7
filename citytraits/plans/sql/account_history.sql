-- uses: posts
WITH marked AS (
    SELECT *, (screen_name, protected) IS DISTINCT FROM lag((screen_name, protected)) OVER account AS starts
    FROM posts
    WHERE user_id IS NOT NULL
    WINDOW account AS (PARTITION BY user_id ORDER BY seq)
), spells AS (
    SELECT user_id, spell_no, screen_name, protected, count(*) AS n_posts, min(seq) AS from_seq
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY seq) AS spell_no FROM marked)
    GROUP BY ALL
)
SELECT
    *,
    lead(from_seq) OVER (PARTITION BY user_id ORDER BY spell_no) AS to_seq,
    arg_max(screen_name, spell_no) OVER (PARTITION BY user_id) AS latest_name
FROM spells
