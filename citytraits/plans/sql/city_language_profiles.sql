-- uses: member_scores, stored_statuses
WITH languages AS (
    SELECT screen_name, first(lang ORDER BY n DESC, lang) AS lang
    FROM (SELECT screen_name, lang, count(*) AS n FROM stored_statuses WHERE lang <> 'und' GROUP BY ALL)
    GROUP BY screen_name
)
SELECT
    city, coalesce(lang, 'und') AS main_lang, facet, count(*) AS n, avg(score) AS mean,
    sum(sum(score)) OVER speakers / sum(count(*)) OVER speakers AS lang_mean
FROM member_scores LEFT JOIN languages USING (screen_name)
GROUP BY city, lang, facet
WINDOW speakers AS (PARTITION BY lang, facet)
