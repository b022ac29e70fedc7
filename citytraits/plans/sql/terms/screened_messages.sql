-- Every message with its JSON object, if it has one, and the reason why it is unusable, if it is.
SELECT
    seq, received_at AT TIME ZONE 'UTC' AS received_at, payload, doc,
    CASE
        WHEN trim(coalesce(payload, ''), E' \t\r\n') = '' THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
        WHEN json_type(doc, '$.user') IS DISTINCT FROM 'OBJECT' THEN 'no_user'
        WHEN json_type(doc, '$.user.screen_name') IS DISTINCT FROM 'VARCHAR' THEN 'bad_name'
        WHEN json_type(doc, '$.user.protected') IS DISTINCT FROM 'BOOLEAN' THEN 'bad_protected'
    END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM stream_messages)
