-- uses: newest, items
SELECT screen_name, count(*)::INTEGER AS n_items, list(item ORDER BY recency) AS content_items
FROM newest JOIN items USING (id)
GROUP BY screen_name
