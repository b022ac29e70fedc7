-- uses: message_hits
SELECT screen_name, city_pos, city, seq, received_at
FROM message_hits
WHERE NOT protected
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY seq, city_pos) = 1
