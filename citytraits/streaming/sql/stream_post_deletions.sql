-- uses: posts, screened_messages
WITH notices AS (
    SELECT try_cast(doc ->> '$.delete.status.id' AS BIGINT) AS id, min(seq) AS deleted_seq
    FROM screened_messages
    WHERE json_type(doc, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
)
SELECT
    id, seq, screen_name, deleted_seq,
    CASE WHEN deleted_seq IS NULL AND json_type(doc, '$.text') = 'VARCHAR' THEN doc ->> '$.text' END AS text
FROM posts JOIN screened_messages USING (seq) LEFT JOIN notices USING (id)
WHERE id IS NOT NULL
