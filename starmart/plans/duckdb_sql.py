"""The jobs' results stated as DuckDB SQL, for cross-checking them.

Each constant is one self-contained statement over the source tables as
views named after them (``landid`` ... ``articleid``, ``feed_lines``). The
statements follow the same rules as the Spark jobs but share no code with
them: bytes are decoded one by one through the charset's character table, a
``;`` separates fields when an even number of quotes precedes it, and the
lookups keep the member with the highest id per name.
"""

from __future__ import annotations

from starmart.functions.charsets import CHARSETS, high_half
from starmart.model import HIERARCHIES
from starmart.plans.jobs import SESSION_MOVES

# ISO-8859-2 characters of the bytes 0xA0..0xFF in byte order (below 0xA0 the
# charset agrees with the code points).
_LATIN2_A0_FF = "".join(high_half("ISO-8859-2")[0x20:]).replace("'", "''")

RECORDS_CTE = f"""
WITH lines AS (
    SELECT DISTINCT file_name, line_no, delivered_at, raw FROM feed_lines
), decoded AS (
    SELECT file_name, line_no, delivered_at, raw,
           array_to_string(list_transform(range(0, length(hex(raw)), 2), lambda i:
               CASE WHEN ('0x' || substr(hex(raw), i + 1, 2))::INTEGER < 160
                    THEN chr(('0x' || substr(hex(raw), i + 1, 2))::INTEGER)
                    ELSE substr('{_LATIN2_A0_FF}',
                                ('0x' || substr(hex(raw), i + 1, 2))::INTEGER - 159, 1) END), '') AS t0
    FROM lines
), texts AS (
    SELECT file_name, line_no, delivered_at, raw,
           CASE WHEN suffix(t0, chr(13)) THEN t0[1:length(t0) - 1] ELSE t0 END AS text
    FROM decoded
), balanced AS (
    SELECT *,
           CASE WHEN (length(text) - length(replace(text, '|', ''))) % 2 = 1
                THEN text || '|' ELSE text END AS bt,
           length(text) - length(replace(text, '|', '')) AS quotes
    FROM texts WHERE line_no > 1 AND text <> ''
), bounded AS (
    SELECT *,
           list_concat([0], list_filter(range(1, length(bt) + 1), lambda i:
               substr(bt, i, 1) = ';'
               AND (i - 1 - length(replace(substr(bt, 1, i - 1), '|', ''))) % 2 = 0),
               [length(bt) + 1]) AS cuts
    FROM balanced
), split AS (
    SELECT file_name, line_no, delivered_at,
           CASE WHEN quotes = 0 THEN string_split(text, ';')
                ELSE list_transform(range(1, len(cuts)), lambda k:
                    array_to_string(list_transform(
                        regexp_extract_all(substr(bt, cuts[k] + 1, cuts[k + 1] - cuts[k] - 1),
                                           '\\|(?:[^|]|\\|\\|)*\\||[^|]+'),
                        lambda t: CASE WHEN starts_with(t, '|')
                                       THEN replace(substr(t, 2, length(t) - 2), '||', '|')
                                       ELSE t END), ''))
           END AS f
    FROM bounded
), records AS (
    SELECT file_name, line_no, delivered_at, len(f)::INTEGER AS field_count,
           f[1] AS date, f[2] AS shop, f[3] AS article, f[4] AS units, f[5] AS profit
    FROM split
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
                THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END AS day,
           CASE WHEN regexp_full_match(units, '[ \\t\\n\\r\\f\\v]*[+-]?[0-9]+[ \\t\\n\\r\\f\\v]*')
                THEN TRY_CAST(regexp_extract(units, '([+-]?[0-9]+)', 1) AS INTEGER) END AS units_value,
           CASE WHEN regexp_full_match(replace(profit, ',', '.'),
                                       '[ \\t\\n\\r\\f\\v]*[+-]?[0-9]+(\\.[0-9]+)?[ \\t\\n\\r\\f\\v]*')
                THEN TRY_CAST(regexp_extract(replace(profit, ',', '.'), '([+-]?[0-9]+(\\.[0-9]+)?)', 1)
                              AS DECIMAL(18, 2)) END AS profit_value
    FROM records
), flat_location AS (
    SELECT s.shopid AS shop_id, l.name AS land, r.name AS region, c.name AS state, s.name AS shop
    FROM shopid s
    JOIN stadtid c ON s.stadtid = c.stadtid
    JOIN regionid r ON c.regionid = r.regionid
    JOIN landid l ON r.landid = l.landid
), flat_product AS (
    SELECT a.articleid AS article_id, c.name AS category, f.name AS family, g.name AS class,
           a.name AS article, a.preis AS price
    FROM articleid a
    JOIN productgroupid g ON a.productgroupid = g.productgroupid
    JOIN productfamilyid f ON g.productfamilyid = f.productfamilyid
    JOIN productcategoryid c ON f.productcategoryid = c.productcategoryid
), shops AS (
    SELECT shop, shop_id, land, region, state FROM flat_location WHERE shop IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop ORDER BY shop_id DESC) = 1
), articles AS (
    SELECT article, article_id, category, family, class, price FROM flat_product
    WHERE article IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article ORDER BY article_id DESC) = 1
), judged AS (
    SELECT p.*, s.shop_id, s.land, s.region, s.state,
           a.article_id, a.category, a.family, a.class, a.price,
           CASE WHEN p.field_count < 5 OR p.units_value IS NULL OR p.profit_value IS NULL
                     THEN 'bad_number'
                WHEN p.units_value = 0 OR p.profit_value = 0 THEN 'zero_measure'
                WHEN s.shop_id IS NULL THEN 'unknown_shop'
                WHEN a.article_id IS NULL THEN 'unknown_article'
                WHEN p.day IS NULL THEN 'bad_date' END AS reject_reason
    FROM parsed p
    LEFT JOIN shops s ON p.shop = s.shop
    LEFT JOIN articles a ON p.article = a.article
), sales AS (
    SELECT land, region, state, shop, category, family, class, article, price, day,
           month(day)::INTEGER AS month, year(day)::INTEGER AS year,
           quarter(day)::INTEGER AS quarter, units_value AS units, profit_value AS profit,
           delivered_at
    FROM judged WHERE reject_reason IS NULL
), dim_location AS (
    SELECT DISTINCT land, region, state, shop FROM sales
), dim_product AS (
    SELECT DISTINCT category, family, class, price, article FROM sales
), dim_time AS (
    SELECT DISTINCT day FROM sales
)
"""


def _rollup(location: str, product: str, time: str) -> str:
    time_type = "DATE" if time == "day" else "INTEGER"
    return RECORDS_CTE + f"""
SELECT {location}, {product}, {time}::{time_type} AS {time},
       sum(profit)::DECIMAL(28, 2) AS profit, sum(units)::BIGINT AS units,
       GROUPING({location}, {product}, {time})::INTEGER AS grouping_id
FROM sales
GROUP BY ROLLUP ({location}, {product}, {time})
ORDER BY {location} NULLS LAST, {product} NULLS LAST, {time} NULLS LAST, grouping_id
"""


FLATTEN_LOCATION_SQL = RECORDS_CTE + "SELECT * FROM flat_location"

FLATTEN_LOCATION_LITERAL_SQL = """
SELECT s.shopid AS shop_id, l.name AS land, r.name AS region, c.name AS state, s.name AS shop
FROM shopid s
JOIN stadtid c ON s.stadtid = c.stadtid
JOIN regionid r ON c.stadtid = r.regionid
JOIN landid l ON r.landid = l.landid
"""

FLATTEN_PRODUCT_SQL = RECORDS_CTE + "SELECT * FROM flat_product"
SHOP_LOOKUP_SQL = RECORDS_CTE + "SELECT * FROM shops"
ARTICLE_LOOKUP_SQL = RECORDS_CTE + "SELECT * FROM articles"

NAME_CONFLICTS_SQL = RECORDS_CTE + """
SELECT 'shop' AS kind, shop AS name, count(*) AS members,
       count(DISTINCT (land, region, state)) AS paths, max(shop_id) AS winner_id
FROM flat_location WHERE shop IS NOT NULL GROUP BY shop HAVING count(*) >= 2
UNION ALL
SELECT 'article', article, count(*),
       count(DISTINCT (category, family, class, price)), max(article_id)
FROM flat_product WHERE article IS NOT NULL GROUP BY article HAVING count(*) >= 2
"""

DECODED_LINES_SQL = RECORDS_CTE + "SELECT file_name, line_no, text FROM texts"

SCANNED_RECORDS_SQL = RECORDS_CTE + """
SELECT file_name, line_no, date, shop, article, units, profit, field_count FROM records
"""

PARSED_SALES_SQL = RECORDS_CTE + """
SELECT file_name, line_no, day, shop, article, units_value AS units, profit_value AS profit
FROM parsed
"""

NONZERO_SALES_SQL = RECORDS_CTE + """
SELECT file_name, line_no, day, shop, article, units_value AS units, profit_value AS profit
FROM parsed
WHERE units_value IS NOT NULL AND profit_value IS NOT NULL AND units_value <> 0 AND profit_value <> 0
"""

ENRICHED_SALES_SQL = RECORDS_CTE + """
SELECT file_name, line_no, day, shop, article, units_value AS units, profit_value AS profit,
       land, region, state, category, family, class, price
FROM judged
"""

REJECTED_SALES_SQL = RECORDS_CTE + """
SELECT file_name, line_no, date, shop, article, units, profit, reject_reason
FROM judged WHERE reject_reason IS NOT NULL
"""

REJECTS_BY_REASON_SQL = RECORDS_CTE + """
SELECT reject_reason, count(*) AS records FROM judged
WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

UNKNOWN_NAMES_SQL = RECORDS_CTE + """
SELECT 'shop' AS kind, shop AS name, count(*) AS records FROM records
WHERE shop IS NOT NULL AND shop NOT IN (SELECT shop FROM shops) GROUP BY shop
UNION ALL
SELECT 'article', article, count(*) FROM records
WHERE article IS NOT NULL AND article NOT IN (SELECT article FROM articles) GROUP BY article
"""

FILE_REPORT_SQL = RECORDS_CTE + """
SELECT l.file_name, max(l.delivered_at) AS delivered_at,
       count(j.line_no) AS records,
       count(j.line_no) FILTER (WHERE j.line_no IS NOT NULL AND j.reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE j.reject_reason = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE j.reject_reason = 'zero_measure') AS zero_measure,
       count(*) FILTER (WHERE j.reject_reason = 'unknown_shop') AS unknown_shop,
       count(*) FILTER (WHERE j.reject_reason = 'unknown_article') AS unknown_article,
       count(*) FILTER (WHERE j.reject_reason = 'bad_date') AS bad_date,
       sum(j.units_value) FILTER (WHERE j.line_no IS NOT NULL AND j.reject_reason IS NULL)::BIGINT AS units,
       sum(j.profit_value) FILTER (WHERE j.line_no IS NOT NULL AND j.reject_reason IS NULL)::DECIMAL(28, 2) AS profit
FROM lines l
LEFT JOIN judged j ON l.file_name = j.file_name AND l.line_no = j.line_no
GROUP BY l.file_name
"""

DAYS_SQL = RECORDS_CTE + """
SELECT DISTINCT day FROM sales
"""

STAR_JOIN_SQL = RECORDS_CTE + """
SELECT land, region, state, shop, category, family, class, article, price, day, month, year,
       quarter, units, profit FROM sales
"""

REPEATED_TRIPLES_SQL = RECORDS_CTE + """
SELECT shop, article, day, count(*) AS rows, sum(units)::BIGINT AS units,
       sum(profit)::DECIMAL(28, 2) AS profit
FROM sales GROUP BY shop, article, day HAVING count(*) >= 2
"""

ROLLUP_LAND_CATEGORY_YEAR_SQL = _rollup("land", "category", "year")
ROLLUP_STATE_FAMILY_QUARTER_SQL = _rollup("state", "family", "quarter")
ROLLUP_SHOP_ARTICLE_DAY_SQL = _rollup("shop", "article", "day")
ROLLUP_REGION_CATEGORY_YEAR_SQL = _rollup("region", "category", "year")
ROLLUP_LAND_FAMILY_YEAR_SQL = _rollup("land", "family", "year")
ROLLUP_LAND_CATEGORY_QUARTER_SQL = _rollup("land", "category", "quarter")
ROLLUP_REGION_FAMILY_QUARTER_SQL = _rollup("region", "family", "quarter")

UNITS_BY_STATE_QUARTER_SQL = RECORDS_CTE + """
SELECT state, quarter, year, sum(units)::BIGINT AS units FROM sales GROUP BY state, quarter, year
"""

UNITS_BY_STATE_QUARTER_ARTICLE_SQL = RECORDS_CTE + """
SELECT state, quarter, year, article, sum(units)::BIGINT AS units
FROM sales GROUP BY state, quarter, year, article
"""

UNITS_BY_STATE_ARTICLE_SQL = RECORDS_CTE + """
SELECT state, article, sum(units)::BIGINT AS units FROM sales GROUP BY state, article
"""

UNITS_BY_ARTICLE_SQL = RECORDS_CTE + """
SELECT article, sum(units)::BIGINT AS units FROM sales GROUP BY article
"""

DISTINCT_ARTICLES_SQL = RECORDS_CTE + "SELECT DISTINCT article FROM sales"

FIRST_ARTICLES_SQL = RECORDS_CTE + """
SELECT (row_number() OVER (ORDER BY article) - 1)::INTEGER AS position,
       'p' || (row_number() OVER (ORDER BY article) - 1) AS column_name, article
FROM (SELECT DISTINCT article FROM sales ORDER BY article LIMIT 10)
"""

FIRST_STATE_SLICE_SQL = RECORDS_CTE + """
SELECT state, article, sum(units)::BIGINT AS units FROM sales
WHERE state = (SELECT min(state) FROM sales) GROUP BY state, article
"""

TOP_ARTICLES_PER_STATE_SQL = RECORDS_CTE + """
SELECT state, rank::INTEGER AS rank, article, units FROM (
    SELECT state, article, sum(units)::BIGINT AS units,
           row_number() OVER (PARTITION BY state ORDER BY sum(units) DESC, article) AS rank
    FROM sales GROUP BY state, article
) WHERE rank <= 3
"""

_SHOWN = "(SELECT list(article ORDER BY article) FROM " \
         "(SELECT DISTINCT article FROM sales ORDER BY article LIMIT 10))"

CROSSTAB_MARGINS_SQL = RECORDS_CTE + f"""
SELECT state, sum(units)::BIGINT AS total,
       coalesce(sum(units) FILTER (WHERE list_contains({_SHOWN}, article)), 0)::BIGINT AS shown_total
FROM sales GROUP BY state
UNION ALL
SELECT NULL, coalesce(sum(units), 0)::BIGINT,
       coalesce(sum(units) FILTER (WHERE list_contains({_SHOWN}, article)), 0)::BIGINT
FROM sales
"""

PIVOT_ARTICLES_SQL = RECORDS_CTE + "SELECT state, quarter, year, " + ", ".join(
    f"CASE WHEN len({_SHOWN}) > {i} THEN coalesce(sum(units) FILTER "
    f"(WHERE article = {_SHOWN}[{i + 1}]), 0) END::BIGINT AS p{i}"
    for i in range(10)
) + " FROM sales GROUP BY state, quarter, year"

ENCODING_BY_FILE_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, raw FROM feed_lines),
counted AS (
    SELECT file_name, line_no, raw,
           len(list_filter(range(0, length(hex(raw)), 2), lambda i:
               ('0x' || substr(hex(raw), i + 1, 2))::INTEGER >= 128)) AS high
    FROM lines
)
SELECT file_name, count(*) AS lines, sum(high)::BIGINT AS non_ascii_bytes,
       count(*) FILTER (WHERE high > 0 AND try(decode(raw)) IS NOT NULL) AS utf8_lines,
       count(*) FILTER (WHERE high > 0 AND try(decode(raw)) IS NULL) AS latin_lines,
       bool_or(line_no = 1 AND starts_with(hex(raw), 'EFBBBF')) AS bom
FROM counted GROUP BY file_name
"""


BUILD_DIM_TIME_SQL = RECORDS_CTE + """
SELECT (year(day) * 10000 + month(day) * 100 + day(day))::BIGINT AS time_id, day,
       month(day)::INTEGER AS month, year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter
FROM dim_time
"""

# Keys are unique per member, so distinct keys equal rows.
SURROGATE_KEYS_SQL = RECORDS_CTE + """
SELECT 'location' AS dimension, count(*) AS rows, count(*) AS distinct_keys FROM dim_location
UNION ALL SELECT 'product', count(*), count(*) FROM dim_product
UNION ALL SELECT 'time', count(*), count(*) FROM dim_time
"""

_NOT_NULL = {
    "dim_location": ("location_id", "land", "region", "state", "shop"),
    "dim_product": ("product_id", "category", "family", "class", "price", "article"),
    "dim_time": ("time_id", "day", "month", "year", "quarter"),
    "fact_sales": ("product_id", "location_id", "time_id", "units", "profit"),
}
# Columns that are derived (keys, calendar parts) or always present in accepted sales.
_NEVER_NULL = {"location_id", "product_id", "time_id", "day", "month", "year", "quarter",
               "units", "profit"}


def _not_null_counts() -> str:
    parts = []
    for table, columns in _NOT_NULL.items():
        source = "sales" if table == "fact_sales" else table
        for column in columns:
            head = f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            if column in _NEVER_NULL:
                parts.append(head + "0::BIGINT AS violations")
            else:
                parts.append(head + f"(count(*) FILTER (WHERE {column} IS NULL))::BIGINT "
                                    f"AS violations FROM {source}")
    return "\nUNION ALL\n".join(parts)


def _length_counts() -> str:
    parts = []
    for table, columns in (("dim_location", ("land", "region", "state", "shop")),
                           ("dim_product", ("category", "family", "class", "article"))):
        for column in columns:
            parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                         f"(count(*) FILTER (WHERE length({column}) > 255))::BIGINT AS violations "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


AUDIT_NOT_NULL_SQL = RECORDS_CTE + _not_null_counts()
AUDIT_LENGTH_SQL = RECORDS_CTE + _length_counts()

_REPEATED = "(SELECT count(*) FROM (SELECT 1 FROM sales GROUP BY shop, article, day " \
            "HAVING count(*) > 1))"

AUDIT_PRIMARY_KEY_SQL = RECORDS_CTE + f"""
SELECT 'dim_location' AS table_name, 'location_id' AS key_columns, 'error' AS severity,
       0::BIGINT AS violations
UNION ALL SELECT 'dim_product', 'product_id', 'error', 0
UNION ALL SELECT 'dim_time', 'time_id', 'error', 0
UNION ALL SELECT 'fact_sales', 'product_id,location_id,time_id', 'warning', {_REPEATED}
"""

AUDIT_FOREIGN_KEY_SQL = """
SELECT 'product_id' AS column_name, 'dim_product' AS dimension, 0::BIGINT AS violations
UNION ALL SELECT 'location_id', 'dim_location', 0
UNION ALL SELECT 'time_id', 'dim_time', 0
"""

_VIOLATIONS = RECORDS_CTE + f""", not_null AS ({_not_null_counts()}
), too_long AS ({_length_counts()}
), per_table AS (
    SELECT table_name, sum(violations)::BIGINT AS violations
    FROM (SELECT * FROM not_null UNION ALL SELECT * FROM too_long) GROUP BY table_name
)
"""

LOAD_SUMMARY_SQL = _VIOLATIONS + """
SELECT 'dim_location' AS table_name, (SELECT count(*) FROM dim_location) AS rows,
       NULL::BIGINT AS units, NULL::DECIMAL(28, 2) AS profit,
       (SELECT violations FROM per_table WHERE table_name = 'dim_location') AS violations
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), NULL, NULL,
       (SELECT violations FROM per_table WHERE table_name = 'dim_product')
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time), NULL, NULL,
       (SELECT violations FROM per_table WHERE table_name = 'dim_time')
UNION ALL SELECT 'fact_sales', count(*), sum(units)::BIGINT, sum(profit)::DECIMAL(28, 2),
       (SELECT violations FROM per_table WHERE table_name = 'fact_sales') FROM sales
UNION ALL SELECT 'rejects', count(*), NULL, NULL, NULL FROM judged WHERE reject_reason IS NOT NULL
"""

PUBLISH_RESULT_SQL = _VIOLATIONS + f"""
SELECT sum(violations) = 0 AS published, sum(violations)::BIGINT AS violations,
       {_REPEATED}::BIGINT AS warnings
FROM per_table
"""

STREAM_LOAD_SUMMARY_SQL = RECORDS_CTE + """
SELECT 'dim_location' AS table_name, count(*) AS rows, NULL::BIGINT AS units,
       NULL::DECIMAL(28, 2) AS profit FROM dim_location
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_time', count(*), NULL, NULL FROM dim_time
UNION ALL SELECT 'fact_sales', count(*), sum(units)::BIGINT, sum(profit)::DECIMAL(28, 2) FROM sales
UNION ALL SELECT 'rejects', count(*), NULL, NULL FROM judged WHERE reject_reason IS NOT NULL
"""

_UTC_DAY = "CAST(timezone('UTC', delivered_at) AS DATE)"

REJECTS_BY_DELIVERY_DAY_SQL = RECORDS_CTE + f"""
SELECT {_UTC_DAY} AS delivered_day, reject_reason, count(*) AS records
FROM judged WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

DISTINCT_FEED_LINES_SQL = """
SELECT DISTINCT file_name, line_no, delivered_at, raw FROM feed_lines
"""

LATE_SALES_BY_DAY_SQL = RECORDS_CTE + f"""
SELECT day,
       count(*) FILTER (WHERE date_diff('day', day, {_UTC_DAY}) <= 30) AS records,
       coalesce(sum(units) FILTER (WHERE date_diff('day', day, {_UTC_DAY}) <= 30), 0)::BIGINT AS units,
       count(*) FILTER (WHERE date_diff('day', day, {_UTC_DAY}) > 30) AS late_records,
       coalesce(sum(units) FILTER (WHERE date_diff('day', day, {_UTC_DAY}) > 30), 0)::BIGINT AS late_units
FROM sales GROUP BY day
"""

CROSSTAB_REPORT_SQL = RECORDS_CTE + f""", shown AS (SELECT {_SHOWN} AS names
), grouped AS (
    SELECT state, quarter, year, GROUPING(state, quarter, year) AS g,
""" + ",\n".join(
    f"           CASE WHEN len((SELECT names FROM shown)) > {i} THEN coalesce(sum(units) FILTER "
    f"(WHERE article = (SELECT names FROM shown)[{i + 1}]), 0) END::BIGINT AS p{i}"
    for i in range(10)
) + """,
           coalesce(sum(units) FILTER (WHERE list_contains((SELECT names FROM shown), article)), 0)::BIGINT
               AS shown_total,
           coalesce(sum(units), 0)::BIGINT AS total
    FROM sales GROUP BY GROUPING SETS ((state, quarter, year), (state), ())
)
SELECT row_number() OVER (ORDER BY g = 7, state, g = 3, quarter, year)::INTEGER AS line,
       CASE g WHEN 0 THEN state || ', Quarter ' || quarter || ', ' || year
              WHEN 3 THEN 'Total' ELSE 'Table Total' END AS label,
       p0, p1, p2, p3, p4, p5, p6, p7, p8, p9, shown_total, total
FROM grouped ORDER BY line
"""


def _text_rollup(location: str, product: str, time: str, extra: str = "") -> str:
    return f"""
SELECT {extra}{location}::VARCHAR AS location, {product}::VARCHAR AS product,
       {time}::VARCHAR AS time, sum(profit)::DECIMAL(28, 2) AS profit, sum(units)::BIGINT AS units,
       GROUPING({location}, {product}, {time})::INTEGER AS grouping_id
FROM sales GROUP BY ROLLUP ({location}, {product}, {time})"""


def _session_views(moves) -> list[tuple[int, str, str, str]]:
    levels = {h.name: list(h.levels) for h in HIERARCHIES}
    at = {h.name: 0 for h in HIERARCHIES}
    views = []
    for step, (kind, hierarchy) in enumerate(moves, start=1):
        top = len(levels[hierarchy]) - 1
        at[hierarchy] = min(at[hierarchy] + 1, top) if kind == "drill" else max(at[hierarchy] - 1, 0)
        views.append((step, *(levels[h][at[h]] for h in ("location", "product", "time"))))
    return views


def navigation_sql(moves) -> str:
    """The views of a drill/roll session, one block per step."""
    parts = [_text_rollup(l, p, t, f"{step} AS step, '{l}' AS location_level, "
                                   f"'{p}' AS product_level, '{t}' AS time_level, ")
             for step, l, p, t in _session_views(moves)]
    return RECORDS_CTE + "\nUNION ALL".join(parts)


def _all_views() -> str:
    parts = []
    loc, prod, tim = (h.levels for h in HIERARCHIES)
    for l in loc:
        for p in prod:
            for t in tim:
                parts.append(_text_rollup(l, p, t, f"'{l}' AS location_level, "
                                                   f"'{p}' AS product_level, '{t}' AS time_level, "))
    return RECORDS_CTE + "\nUNION ALL".join(parts)


ALL_VIEWS_SQL = _all_views()

# The flagship over a feed cut to its header lines: one grand-total row.
ROLLUP_OVER_HEADERS_SQL = ROLLUP_LAND_CATEGORY_YEAR_SQL.replace(
    "SELECT DISTINCT file_name, line_no, delivered_at, raw FROM feed_lines",
    "SELECT DISTINCT file_name, line_no, delivered_at, raw FROM feed_lines WHERE line_no = 1", 1)
NAVIGATION_SQL = navigation_sql(SESSION_MOVES)


def _charset_rows() -> str:
    rows = []
    for charset in CHARSETS:
        for offset, char in enumerate(high_half(charset)):
            text = "NULL" if char is None else "'" + char.replace("'", "''") + "'"
            rows.append(f"({0x80 + offset}, '{charset}', {text})")
    return ",\n    ".join(rows)


BYTE_PROFILE_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, raw FROM feed_lines),
bytes AS (
    SELECT file_name, line_no, ('0x' || substr(hex(raw), i * 2 + 1, 2))::INTEGER AS byte
    FROM lines, range(0, octet_length(raw)) AS r(i)
),
counts AS (
    SELECT byte, count(*) AS occurrences, count(DISTINCT (file_name, line_no)) AS lines
    FROM bytes WHERE byte >= 128 GROUP BY byte
),
charset_table(byte, charset, decoded) AS (VALUES
    {_charset_rows()}
)
SELECT c.byte::INTEGER AS byte, t.charset, c.occurrences, c.lines, t.decoded
FROM counts c JOIN charset_table t ON c.byte = t.byte
"""


ORPHAN_MEMBERS_SQL = """
WITH region_ok AS (SELECT regionid FROM regionid WHERE landid IN (SELECT landid FROM landid)),
city_ok AS (SELECT stadtid FROM stadtid WHERE regionid IN (SELECT regionid FROM region_ok)),
family_ok AS (SELECT productfamilyid FROM productfamilyid
              WHERE productcategoryid IN (SELECT productcategoryid FROM productcategoryid)),
group_ok AS (SELECT productgroupid FROM productgroupid
             WHERE productfamilyid IN (SELECT productfamilyid FROM family_ok))
SELECT 'regionid' AS table_name, regionid AS member_id, landid AS parent_id, name,
       CASE WHEN landid IS NULL OR landid NOT IN (SELECT landid FROM landid)
            THEN 'missing_parent' ELSE 'broken_ancestor' END AS reason
FROM regionid WHERE regionid NOT IN (SELECT regionid FROM region_ok)
UNION ALL
SELECT 'stadtid', stadtid, regionid, name,
       CASE WHEN regionid IS NULL OR regionid NOT IN (SELECT regionid FROM regionid)
            THEN 'missing_parent' ELSE 'broken_ancestor' END
FROM stadtid WHERE stadtid NOT IN (SELECT stadtid FROM city_ok)
UNION ALL
SELECT 'shopid', shopid, stadtid, name,
       CASE WHEN stadtid IS NULL OR stadtid NOT IN (SELECT stadtid FROM stadtid)
            THEN 'missing_parent' ELSE 'broken_ancestor' END
FROM shopid WHERE stadtid IS NULL OR stadtid NOT IN (SELECT stadtid FROM city_ok)
UNION ALL
SELECT 'productfamilyid', productfamilyid, productcategoryid, name,
       CASE WHEN productcategoryid IS NULL
                 OR productcategoryid NOT IN (SELECT productcategoryid FROM productcategoryid)
            THEN 'missing_parent' ELSE 'broken_ancestor' END
FROM productfamilyid WHERE productfamilyid NOT IN (SELECT productfamilyid FROM family_ok)
UNION ALL
SELECT 'productgroupid', productgroupid, productfamilyid, name,
       CASE WHEN productfamilyid IS NULL
                 OR productfamilyid NOT IN (SELECT productfamilyid FROM productfamilyid)
            THEN 'missing_parent' ELSE 'broken_ancestor' END
FROM productgroupid WHERE productgroupid NOT IN (SELECT productgroupid FROM group_ok)
UNION ALL
SELECT 'articleid', articleid, productgroupid, name,
       CASE WHEN productgroupid IS NULL
                 OR productgroupid NOT IN (SELECT productgroupid FROM productgroupid)
            THEN 'missing_parent' ELSE 'broken_ancestor' END
FROM articleid WHERE productgroupid IS NULL OR productgroupid NOT IN (SELECT productgroupid FROM group_ok)
"""

# Shops holding at least one percent of all accepted sales, counted exactly.
HEAVY_SHOPS_SQL = RECORDS_CTE + """
SELECT shop, count(*) AS records FROM sales GROUP BY shop
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales)
"""

YEAR_ROLLUPS_SQL = RECORDS_CTE + """
SELECT year, land, category, quarter, sum(profit)::DECIMAL(28, 2) AS profit,
       sum(units)::BIGINT AS units, GROUPING(land, category, quarter)::INTEGER AS grouping_id
FROM sales GROUP BY GROUPING SETS ((year, land, category, quarter), (year, land, category),
                                   (year, land), (year))
"""

COMPARE_YEARS_SQL = RECORDS_CTE + """
, sums AS (
    SELECT state, category, year, quarter, sum(units)::BIGINT AS units,
           sum(profit)::DECIMAL(28, 2) AS profit
    FROM sales GROUP BY ALL
), next_year AS (
    SELECT state, category, year + 1 AS year, quarter, units AS units_before, profit AS profit_before
    FROM sums
)
SELECT state, category, year::INTEGER AS year, quarter::INTEGER AS quarter, units, units_before,
       profit, profit_before,
       CASE WHEN units_before > 0 THEN units / units_before - 1 END AS growth
FROM sums FULL JOIN next_year USING (state, category, year, quarter)
WHERE year * 4 + quarter <= (SELECT max(year * 4 + quarter) FROM sums)
"""

COMPARE_VERSIONS_SQL = RECORDS_CTE + """
, old AS (
    SELECT state, year, quarter, sum(units)::BIGINT AS old_units, sum(profit)::DECIMAL(28, 2) AS old_profit
    FROM sales WHERE timezone('UTC', delivered_at) < TIMESTAMP '2019-01-01' GROUP BY ALL
), new AS (
    SELECT state, year, quarter, sum(units)::BIGINT AS new_units, sum(profit)::DECIMAL(28, 2) AS new_profit
    FROM sales GROUP BY ALL
)
SELECT state, year, quarter,
       CASE WHEN old_units IS NULL THEN 'added' WHEN new_units IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_units, new_units, old_profit, new_profit
FROM old FULL JOIN new USING (state, year, quarter)
WHERE old_units IS DISTINCT FROM new_units OR old_profit IS DISTINCT FROM new_profit
"""

CLASS_MARGINS_SQL = RECORDS_CTE + """
, priced AS (
    SELECT *, CASE WHEN TRY_CAST(price AS DECIMAL(20, 2)) > 0
                   THEN TRY_CAST(price AS DECIMAL(20, 2)) END AS list_price
    FROM sales
), sums AS (
    SELECT category, family, class, count(*) AS sales, count(*) - count(list_price) AS unpriced,
           coalesce(sum(units * list_price), 0)::DECIMAL(28, 2) AS list_revenue,
           coalesce(sum(profit) FILTER (list_price IS NOT NULL), 0)::DECIMAL(28, 2) AS profit
    FROM priced GROUP BY ALL
)
SELECT *, profit::DOUBLE / nullif(list_revenue::DOUBLE, 0) AS margin FROM sums
"""

# Job (in starmart.plans.jobs) -> the statement that states its result.
JOB_STATEMENTS = {
    "stored_crosstab": CROSSTAB_REPORT_SQL,
    "stored_year_rollups": YEAR_ROLLUPS_SQL,
    "compare_star_versions": COMPARE_VERSIONS_SQL,
    "compare_years": COMPARE_YEARS_SQL,
    "class_margins": CLASS_MARGINS_SQL,
    "flatten_location": FLATTEN_LOCATION_SQL,
    "flatten_location_literal": FLATTEN_LOCATION_LITERAL_SQL,
    "flatten_product": FLATTEN_PRODUCT_SQL,
    "dedupe_shops": SHOP_LOOKUP_SQL,
    "dedupe_articles": ARTICLE_LOOKUP_SQL,
    "name_conflicts": NAME_CONFLICTS_SQL,
    "decode_feed_latin2": DECODED_LINES_SQL,
    "scan_feed": SCANNED_RECORDS_SQL,
    "parse_sales": PARSED_SALES_SQL,
    "filter_zero_sales": NONZERO_SALES_SQL,
    "enrich_sales": ENRICHED_SALES_SQL,
    "rejected_sales": REJECTED_SALES_SQL,
    "reject_summary": REJECTS_BY_REASON_SQL,
    "unmatched_members": UNKNOWN_NAMES_SQL,
    "feed_file_report": FILE_REPORT_SQL,
    "star_join_sales": STAR_JOIN_SQL,
    "repeated_triples": REPEATED_TRIPLES_SQL,
    "rollup_sales": ROLLUP_LAND_CATEGORY_YEAR_SQL,
    "rollup_mixed": ROLLUP_STATE_FAMILY_QUARTER_SQL,
    "rollup_finest": ROLLUP_SHOP_ARTICLE_DAY_SQL,
    "drill_location": ROLLUP_REGION_CATEGORY_YEAR_SQL,
    "drill_product": ROLLUP_LAND_FAMILY_YEAR_SQL,
    "drill_time": ROLLUP_LAND_CATEGORY_QUARTER_SQL,
    "roll_up_time": ROLLUP_REGION_FAMILY_QUARTER_SQL,
    "units_by_state_quarter": UNITS_BY_STATE_QUARTER_SQL,
    "units_by_state_quarter_article": UNITS_BY_STATE_QUARTER_ARTICLE_SQL,
    "units_by_state_article": UNITS_BY_STATE_ARTICLE_SQL,
    "units_by_article": UNITS_BY_ARTICLE_SQL,
    "distinct_articles": DISTINCT_ARTICLES_SQL,
    "first_articles": FIRST_ARTICLES_SQL,
    "state_article_slice": FIRST_STATE_SLICE_SQL,
    "top_articles_per_state": TOP_ARTICLES_PER_STATE_SQL,
    "crosstab_margins": CROSSTAB_MARGINS_SQL,
    "pivot_articles": PIVOT_ARTICLES_SQL,
    "encoding_by_file": ENCODING_BY_FILE_SQL,
    "build_dim_time": BUILD_DIM_TIME_SQL,
    "surrogate_keys": SURROGATE_KEYS_SQL,
    "audit_not_null": AUDIT_NOT_NULL_SQL,
    "audit_length": AUDIT_LENGTH_SQL,
    "audit_primary_key": AUDIT_PRIMARY_KEY_SQL,
    "audit_foreign_key": AUDIT_FOREIGN_KEY_SQL,
    "load_star": LOAD_SUMMARY_SQL,
    "reload_after_stop": LOAD_SUMMARY_SQL,
    "publish_star_version": PUBLISH_RESULT_SQL,
    "crosstab_report": CROSSTAB_REPORT_SQL,
    "cube_all_views": ALL_VIEWS_SQL,
    "encoding_profile": BYTE_PROFILE_SQL,
    "navigate_cube": NAVIGATION_SQL,
    "orphan_hierarchy_members": ORPHAN_MEMBERS_SQL,
    "approx_heavy_shops": HEAVY_SHOPS_SQL,
}
