-- The first delivery of each post.
-- uses: messages
SELECT * FROM messages QUALIFY id IS NULL OR seq = min(seq) OVER (PARTITION BY id)
