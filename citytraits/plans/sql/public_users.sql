-- uses: posts
SELECT
    screen_name,
    count(*) FILTER (NOT protected) AS n_public_posts,
    min(seq) FILTER (NOT protected) AS first_seq,
    max(seq) FILTER (NOT protected) AS last_seq,
    count(*) FILTER (protected) AS n_protected_posts,
    arg_max(protected, seq) AS protected_now
FROM posts
GROUP BY screen_name
HAVING n_public_posts > 0
