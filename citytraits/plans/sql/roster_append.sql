-- uses: members, message_hits
SELECT screen_name, number, city, false AS is_new FROM members
UNION ALL
SELECT
    screen_name,
    min(place) + (SELECT coalesce(max(number), 0) FROM screened_lines WHERE reason IS NULL),
    lower(trim(arg_min(city, seq), ' ')),
    true
FROM (SELECT *, row_number() OVER (ORDER BY seq) AS place FROM message_hits WHERE is_first)
WHERE NOT protected AND screen_name NOT IN (SELECT screen_name FROM members)
GROUP BY screen_name
