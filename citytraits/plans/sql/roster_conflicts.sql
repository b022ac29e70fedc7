-- uses: screened_lines
SELECT
    screen_name, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
    list_sort(list(DISTINCT city)) AS cities, first(city ORDER BY number, city) AS kept_city,
    count(DISTINCT city) > 1 AS in_conflict
FROM screened_lines
WHERE reason IS NULL
GROUP BY screen_name
HAVING count(*) > 1
