-- uses: newest
SELECT id, screen_name, recency::INTEGER AS recency, if(recency <= 200, 1, 2) AS page_no, lang, text FROM newest
