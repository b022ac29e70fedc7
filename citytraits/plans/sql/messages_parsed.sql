-- uses: messages
SELECT *, id IS NOT NULL AND seq > min(seq) OVER (PARTITION BY id) AS redelivery FROM messages
