"""Brute-force reference implementations of the exact queries in DuckDB SQL."""

_WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WORDS_AFTER_SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, md5_number(string_agg(word, ' ') OVER ahead) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeated AS (
    SELECT doc_id, place, true AS found FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
marked AS (
    SELECT doc_id, place, word,
           count(found) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeated USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS.format(text=_LOWERCASE_TEXT)} AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
    FROM words
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached
GROUP BY doc_id
"""

PERIODIC_RUNS = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
),
matches AS (
    SELECT doc_id, a.place, b.place - a.place AS period,
           a.place - row_number() OVER (PARTITION BY doc_id, period ORDER BY a.place) AS stretch
    FROM words a JOIN words b USING (doc_id, word) WHERE a.place < b.place
),
stretches AS (
    SELECT doc_id, period, min(place) AS start, count(*) + period AS length
    FROM matches GROUP BY doc_id, period, stretch HAVING length >= greatest(12, 2 * period)
),
runs AS (SELECT doc_id, start, length, min(period) AS period FROM stretches GROUP BY ALL),
found AS (
    SELECT doc_id, count(*) AS n_runs, first(runs ORDER BY length DESC, start, period) AS longest,
           string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period)
               AS listed
    FROM runs GROUP BY doc_id
),
dropped AS (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs),
kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS collapsed
    FROM words ANTI JOIN dropped USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_runs, 0) AS n_runs, longest.start, longest.length, longest.period,
       1000 * longest.length // longest.period AS exponent_milli,
       sha256(coalesce(listed, '')) AS runs_sha256,
       sha256(coalesce(collapsed, '')) AS collapsed_sha256
FROM documents LEFT JOIN found USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

_TERMS = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BEST_MATCHES = f"""
WITH terms AS (SELECT doc_id, {_TERMS} AS term FROM documents),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, count(*) AS length FROM terms),
postings AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
norms AS (
    SELECT doc_id, 10 + 90 * count(*) * documents // length AS norm
    FROM terms, corpus GROUP BY doc_id, documents, length
),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, documents
),
scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
