-- Each valid message with each box that holds it.
-- uses: messages
SELECT messages.*, city_pos, city, city_pos = min(city_pos) OVER (PARTITION BY seq) AS is_first
FROM messages JOIN city_boxes ON lon BETWEEN west AND east AND lat BETWEEN south AND north
