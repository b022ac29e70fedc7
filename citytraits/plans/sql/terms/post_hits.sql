-- Each post with each box that holds it.
-- uses: posts, message_hits
SELECT * FROM message_hits WHERE seq IN (SELECT seq FROM posts)
