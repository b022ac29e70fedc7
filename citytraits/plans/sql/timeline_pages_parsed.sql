-- uses: page_statuses
SELECT * FROM page_statuses
