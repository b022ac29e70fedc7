-- uses: page_statuses, stored_statuses
WITH incoming AS (
    SELECT id, screen_name, user_id, created_at, lang, text, in_reply_to_status_id
    FROM page_statuses
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, item_no DESC) = 1
),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM stored_statuses)
SELECT *, if(id IN (SELECT id FROM statuses), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored_statuses WHERE id NOT IN (SELECT id FROM changed)
