-- Every token of every status. Unicode lowers a dotted capital I to i and a combining dot; DuckDB drops the dot.
-- uses: stored_statuses
SELECT id, screen_name, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z]+')) AS term
FROM stored_statuses
