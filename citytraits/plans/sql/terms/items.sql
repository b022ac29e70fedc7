-- Each status as a content item.
-- uses: stored_statuses
SELECT
    id,
    {
        userid: user_id::VARCHAR, id: id::VARCHAR, sourceid: 'python-twitter', contenttype: 'text/plain',
        language: lang, content: text, reply: in_reply_to_status_id IS NULL, forward: false
    } AS item
FROM stored_statuses
