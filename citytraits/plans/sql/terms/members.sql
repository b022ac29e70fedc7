-- Each user of the roster with their lowest valid line.
-- uses: screened_lines
SELECT screen_name, number, city, count(*) OVER (PARTITION BY screen_name) AS n_lines
FROM screened_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY number, city) = 1
