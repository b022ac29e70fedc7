-- uses: screened_lines
SELECT file_name, line, reason, count(*) AS n_copies FROM screened_lines WHERE reason IS NOT NULL GROUP BY ALL
