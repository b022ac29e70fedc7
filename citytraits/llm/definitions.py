"""Single-machine DuckDB SQL reference implementations of the corpus queries, used to validate the Spark results."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < stored_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', stored_id, NULL) AS refers_to, NULL::VARCHAR AS error
FROM payloads
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id,
        translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id,
            unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM worded WHERE len(words) > 0
    )
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGE_REPORT = rf"""
WITH {_WORDS_CTE},
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS later FROM windows),
marked AS (SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM worded LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

QUALITY_REPORT = rf"""
WITH {_WORDS_CTE},
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
windows AS (
    SELECT *, if(count(*) OVER ahead = 8, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(passage) OVER (PARTITION BY doc_id, passage) > 1), range(8) AS steps(step)
    GROUP BY doc_id
),
judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS repeated,
        n_words < 20 OR 100 * repeated > 30 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 25 * n_words OR 100 * n_dup_lines > 60 * len(lines)
            OR word_chars > 25 * n_words AS failed,
        nullif(regexp_extract(lower(trim(source)),
            '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS host
    FROM worded LEFT JOIN repeats USING (doc_id)
),
hosts AS (SELECT host, count(*) AS n, avg(failed::INT) AS rate FROM judged WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT avg(rate) AS mean, (var_samp(rate) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS correlation,
        if(isfinite(correlation) AND correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
),
verdicts AS (SELECT host, rate, (n * rate + mean * strength) / (n + strength) AS host_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
    NOT failed AND NOT coalesce(least(rate, host_rate) > 0.5, false) AS kept, failed, host, host_rate,
    coalesce(least(rate, host_rate) > 0.5, false) AS host_rejected
FROM judged LEFT JOIN verdicts USING (host)
"""
