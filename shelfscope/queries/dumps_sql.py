"""Dump parsing in plain DuckDB SQL, using one window partition per file."""

from shelfscope.functions.dump_grammar import REVIEW_PATTERN

_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
_REVIEW_REGEX = "(?i)" + REVIEW_PATTERN.replace(
    r"\s", f"[{_WHITESPACE_CHARS}]"
).replace(r"\S", f"[^{_WHITESPACE_CHARS}]")


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def _value(label: str) -> str:
    value_expr = _strip_sql(f"split_part(line, '{label}', 2)")
    return f"CASE WHEN starts_with(line, '{label}') THEN {value_expr} END"


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


PARSED_DUMP = f"""
stripped AS (SELECT file_name, line_no, {_strip_sql("line_text")} AS line FROM dump_lines),
numbered AS (
    SELECT *, count(*) FILTER (starts_with(line, 'Id:'))
              OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
    FROM stripped WHERE line <> ''
),
lines AS (
    SELECT *, regexp_split_to_array(line, '[{_WHITESPACE_CHARS}]+') AS words,
           last_value({_value("ASIN:")} IGNORE NULLS)
           OVER (PARTITION BY file_name, record_no ORDER BY line_no) AS asin_above
    FROM numbered
),
record_fields AS (
    SELECT file_name, record_no, count(DISTINCT asin_above) AS asins,
           arg_max({_value("Id:")}, line_no) AS id_text,
           arg_max({_value("ASIN:")}, line_no) AS asin,
           arg_max({_value("title:")}, line_no) AS title,
           arg_max({_value("group:")}, line_no) AS product_group,
           arg_max({_value("salesrank:")}, line_no) AS rank_text
    FROM lines WHERE record_no > 0 GROUP BY ALL
),
records AS (
    SELECT *, {_parse_integer_sql("id_text")} AS product_id, {_parse_integer_sql("rank_text")} AS salesrank
    FROM record_fields
),
filled_records AS (
    SELECT * REPLACE (coalesce(nullif(title, ''), 'Sem Nome') AS title,
                      coalesce(nullif(product_group, ''), 'Sem Grupo') AS product_group)
    FROM records
),
dump_links AS (
    SELECT file_name, record_no, asin_above AS asin, unnest(words[3:]) AS similar_asin
    FROM lines WHERE record_no > 0 AND starts_with(line, 'similar:')
),
paths AS (
    SELECT file_name, line_no, record_no, asin,
           list_filter(list_transform(string_split(line, '|'), lambda tag: {_strip_sql("tag")}),
                       lambda tag: tag <> '') AS tags
    FROM lines JOIN records USING (file_name, record_no) WHERE starts_with(line, '|')
),
dump_tags AS (
    SELECT file_name, line_no, record_no, asin, unnest(tags) AS category_name,
           generate_subscripts(tags, 1)::INT AS depth
    FROM paths
),
matches AS (
    SELECT *, unnest(regexp_extract(line, '{_REVIEW_REGEX}',
                     ['date_text', 'customer_id', 'stars', 'voters', 'likes']))
    FROM lines
    WHERE regexp_matches(line, '{_REVIEW_REGEX}')
      AND NOT regexp_matches(line, '^(Id:|ASIN:|title:|group:|salesrank:|similar:|[|])')
),
review_lines AS (
    SELECT file_name, line_no, record_no, line, asin_above AS asin, customer_id, date_text,
           CASE WHEN date_text >= '0001' THEN try_cast(date_text AS DATE) END AS review_date,
           '00:00:00' AS review_time, try_cast(stars AS BIGINT) AS rating,
           try_cast(voters AS BIGINT) AS votes, try_cast(likes AS BIGINT) AS helpful
    FROM matches
),
dump_reviews AS (FROM review_lines WHERE record_no > 0 AND review_date IS NOT NULL),
faults AS (
    SELECT file_name, record_no, 'stray_field' AS fault FROM lines
    WHERE record_no = 0 AND regexp_matches(line, '^(ASIN:|title:|group:|salesrank:|[|])')
    UNION SELECT file_name, record_no, 'stray_field' FROM review_lines
    WHERE record_no = 0 AND review_date IS NOT NULL
    UNION SELECT file_name, record_no, 'bad_id' FROM records WHERE product_id IS NULL
    UNION SELECT file_name, record_no, 'bad_asin' FROM records
    WHERE asins <> 1 OR length(asin) NOT BETWEEN 1 AND 10
    UNION SELECT file_name, record_no, 'long_group' FROM records WHERE length(product_group) > 50
    UNION SELECT file_name, record_no, 'big_rank' FROM records
    WHERE regexp_full_match(rank_text, '[+-]?[0-9]+') AND try_cast(rank_text AS INT) IS NULL
    UNION SELECT file_name, record_no, 'bad_review' FROM dump_reviews
    WHERE (asin IS NOT NULL AND rating BETWEEN 1 AND 5 AND length(customer_id) <= 70
           AND votes <= 2147483647 AND helpful <= 2147483647) IS NOT TRUE
)
"""

RECORD_TEXTS = f"""
WITH {PARSED_DUMP}
SELECT file_name, record_no, count(*) AS line_count,
       string_agg(line, chr(10) ORDER BY line_no) AS record_text
FROM lines WHERE record_no > 0 GROUP BY ALL
"""

_RECORD_COLUMNS = (
    "file_name, record_no, product_id, asin, title, product_group, salesrank"
)

RECORD_FIELDS = f"WITH {PARSED_DUMP} SELECT {_RECORD_COLUMNS} FROM records"

FILLED_RECORD_FIELDS = (
    f"WITH {PARSED_DUMP} SELECT {_RECORD_COLUMNS} FROM filled_records"
)

RECORD_RANKS = (
    f"WITH {PARSED_DUMP} SELECT file_name, record_no, asin, salesrank FROM records"
)

EXTRACTED_LINKS = (
    f"WITH {PARSED_DUMP} SELECT file_name, asin, similar_asin FROM dump_links"
)

EXTRACTED_TAGS = (
    f"WITH {PARSED_DUMP} SELECT file_name, asin, category_name, depth FROM dump_tags"
)

EXTRACTED_REVIEWS = f"""
WITH {PARSED_DUMP}
SELECT file_name, asin, customer_id, review_date, review_time, rating, votes, helpful
FROM dump_reviews
"""

INVALID_REVIEW_DATES = f"""
WITH {PARSED_DUMP}
SELECT file_name, asin, line AS line_text, date_text
FROM review_lines WHERE record_no > 0 AND review_date IS NULL
"""

VALIDATION_ERRORS = f"WITH {PARSED_DUMP} SELECT * FROM faults"

COUNT_MISMATCHES = f"""
WITH {PARSED_DUMP},
declarations AS (
    SELECT file_name, record_no, split_part(line, ':', 1) AS kind,
           words[if(kind = 'reviews', list_position(words, 'downloaded:') + 1, 2)] AS token
    FROM lines WHERE record_no > 0 AND regexp_matches(line, '^(similar|categories|reviews):')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, record_no, kind)
),
finds AS (
    SELECT file_name, record_no, 'similar' AS kind FROM dump_links
    UNION ALL SELECT file_name, record_no, 'categories' FROM paths
    UNION ALL SELECT file_name, record_no, 'reviews' FROM dump_reviews
),
compared AS (
    SELECT file_name, record_no, kind, {_parse_integer_sql("token")} AS declared, count(finds.kind) AS found
    FROM declarations LEFT JOIN finds USING (file_name, record_no, kind) GROUP BY ALL
)
SELECT * FROM compared WHERE declared <> found
"""

CHANGED_FIELDS = f"""
WITH {PARSED_DUMP},
latest AS (
    FROM filled_records
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY file_name DESC, record_no DESC) = 1
),
compared AS (
    SELECT asin, unnest(['product_id', 'title', 'product_group', 'salesrank']) AS field,
           unnest([p.product_id::TEXT, p.title, p.product_group, p.salesrank::TEXT]) AS old_value,
           unnest([l.product_id::TEXT, l.title, l.product_group, l.salesrank::TEXT]) AS new_value
    FROM products p JOIN latest l USING (asin)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
"""

RENDERED_RECORDS = """
WITH link_lists AS (
    SELECT asin, count(*) || ' ' || string_agg(similar_asin, ' ' ORDER BY similar_asin) AS listed
    FROM similar_products GROUP BY asin
),
lines(asin, place, name, review_id, line) AS (
    SELECT asin, unnest(range(6)), '', 0,
           unnest(['Id: ' || product_id, 'ASIN: ' || asin, 'title: ' || title,
                   'group: ' || product_group, 'salesrank: ' || salesrank,
                   'similar: ' || coalesce(listed, '0')])
    FROM products LEFT JOIN link_lists USING (asin)
    UNION ALL
    SELECT asin, 6, category_name, 0, '|' || category_name
    FROM product_categories JOIN categories USING (category_id)
    UNION ALL
    SELECT asin, 7, '', review_id,
           format('{:04d}-{}-{} customer: {} rating: {} votes: {} helpful: {}', year(review_date),
                  month(review_date), day(review_date), customer_id, rating, votes, helpful)
    FROM reviews
)
SELECT asin, string_agg(translate(line, chr(13) || chr(10), '  '), chr(10)
                        ORDER BY place, name, review_id) AS record_text
FROM lines GROUP BY asin
"""
