-- The statuses on the fetched pages.
WITH pages AS (
    SELECT *, CASE WHEN http_code = 200 AND json_valid(body) THEN json_extract(body, '$[*]') END AS docs
    FROM timeline_pages
)
SELECT
    page_id, (place - 1)::INTEGER AS item_no, screen_name, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
    CASE WHEN json_type(doc, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.user.id' AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(doc ->> '$.created_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        THEN try_cast(doc ->> '$.created_at' AS TIMESTAMP) END AS created_at,
    CASE WHEN json_type(doc, '$.lang') = 'VARCHAR' THEN doc ->> '$.lang' END AS lang,
    CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN doc ->> '$.text' END AS text,
    CASE WHEN json_type(doc, '$.in_reply_to_status_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.in_reply_to_status_id' AS BIGINT) END AS in_reply_to_status_id
FROM (SELECT page_id, screen_name, fetched_at, unnest(docs) AS doc, generate_subscripts(docs, 1) AS place FROM pages)
WHERE id IS NOT NULL AND user_id IS NOT NULL
