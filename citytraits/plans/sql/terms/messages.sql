-- The valid messages, redeliveries included.
-- uses: screened_messages
SELECT
    seq, received_at,
    CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(doc ->> '$.created_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        THEN try_cast(doc ->> '$.created_at' AS TIMESTAMP) END AS created_at,
    CASE WHEN json_type(doc, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.user.id' AS BIGINT) END AS user_id,
    doc ->> '$.user.screen_name' AS screen_name,
    (doc ->> '$.user.protected')::BOOLEAN AS protected,
    CASE WHEN located THEN (doc ->> '$.coordinates.coordinates[0]')::DOUBLE END AS lon,
    CASE WHEN located THEN (doc ->> '$.coordinates.coordinates[1]')::DOUBLE END AS lat
FROM (
    SELECT
        *,
        json_type(doc, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(doc, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS located
    FROM screened_messages
    WHERE reason IS NULL
)
