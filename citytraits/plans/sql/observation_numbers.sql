-- uses: message_hits
SELECT
    city_pos, seq, screen_name,
    row_number() OVER (ORDER BY city_pos, seq) AS number,
    row_number() OVER (PARTITION BY city_pos ORDER BY seq) AS city_number
FROM message_hits
