-- Every roster line with its fields, and the reason why it is malformed, if it is.
SELECT
    file_name, line, try_cast(fields[1] AS BIGINT) AS number,
    lower(replace(fields[2], 'İ', 'i' || chr(775))) AS city, fields[3] AS screen_name,
    CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(fields) < 3 THEN 'too_few_fields'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_number'
        WHEN fields[2] = '' THEN 'no_city'
        WHEN fields[3] = '' THEN 'no_name'
    END AS reason
FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields FROM roster_lines)
