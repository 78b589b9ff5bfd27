"""DuckDB SQL equivalents of the region configuration and feed page jobs."""

from tidebook.plans.common import ADDRESS_TEMPLATE

_FIELDS = """[
    'id', 'type', 'stationID', 'volumeEntered', 'volume', 'minVolume', 'buy', 'price', 'issued',
    'duration']"""


def _parse_integer_sql(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def _parse_price_sql(expr: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast({expr} AS FLOAT)) THEN try_cast({expr} AS FLOAT) END"""


_PAGES_CTE = """
documents AS (
    SELECT DISTINCT poll_id, region_id, href, body,
           (CASE WHEN json_valid(body) THEN body END)::JSON AS doc
    FROM feed_pages
),
pages AS MATERIALIZED (
    SELECT *,
           CASE WHEN body IS NULL THEN 'no_body'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN json_type(doc, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN json_array_length(doc, '$.items')::INT END AS item_count,
           CASE WHEN status <> 'ok' THEN NULL WHEN NOT json_exists(doc, '$.next') THEN 'last'
                WHEN json_type(doc, '$.next.href') = 'VARCHAR' THEN 'next'
                ELSE 'broken' END AS link,
           CASE WHEN link = 'next' THEN doc ->> '$.next.href' END AS next_href
    FROM documents
)"""

_ITEMS_CTE = f"""
items AS MATERIALIZED (
    SELECT poll_id, region_id, href, unnest(range(item_count))::INT AS item_pos,
           unnest(json_extract(doc, '$.items[*]')) AS item
    FROM pages WHERE status = 'ok'
),
fields AS (
    SELECT *, item ->> ('$.' || field_name) AS text
    FROM (SELECT *, unnest({_FIELDS}) AS field_name FROM items)
),
violations AS (
    SELECT poll_id, region_id, href, item_pos, field_name,
           CASE WHEN NOT coalesce(json_exists(item, '$.' || field_name), false) THEN 'missing'
                WHEN text IS NULL THEN
                    CASE WHEN field_name NOT IN ('stationID', 'volumeEntered', 'minVolume', 'buy')
                         THEN 'null' END
                WHEN field_name = 'id' AND length(text) > 10 THEN 'too_long'
                WHEN field_name IN ('type', 'volumeEntered', 'volume', 'minVolume')
                     AND {_parse_integer_sql("text", "INT")} IS NULL
                  OR field_name = 'stationID' AND {_parse_integer_sql("text", "BIGINT")} IS NULL
                  OR field_name = 'price' AND {_parse_price_sql("text")} IS NULL THEN 'unconvertible'
           END AS problem
    FROM fields WHERE problem IS NOT NULL
)"""

CHAINS_CTE = f"""{_PAGES_CTE},
walk AS (
    SELECT poll_id, region_id, start_href AS href, [start_href] AS path FROM feed_polls
    UNION ALL
    SELECT poll_id, region_id, next_href, list_append(path, next_href)
    FROM walk JOIN pages USING (poll_id, region_id, href) WHERE NOT list_contains(path, next_href)
),
chains AS (
    SELECT poll_id, region_id, len(path)::INT - 1 AS page_no, href,
           first_value(
               CASE WHEN status IS NULL THEN 'missing_page' WHEN status <> 'ok' THEN 'bad_page'
                    WHEN link = 'last' THEN 'complete' WHEN link = 'broken' THEN 'bad_link'
                    ELSE 'cycle' END
           ) OVER (PARTITION BY poll_id, region_id ORDER BY len(path) DESC) AS chain_status
    FROM walk LEFT JOIN pages USING (poll_id, region_id, href)
)"""

FETCHED_CTE = f"""{CHAINS_CTE}, {_ITEMS_CTE},
fetched AS MATERIALIZED (
    SELECT poll_id, region_id, region_ord, page_no, item_pos, item ->> '$.id' AS id,
           {_parse_integer_sql("item ->> '$.type'", "INT")} AS type_id,
           {_parse_integer_sql("item ->> '$.stationID'", "BIGINT")} AS station_id,
           {_parse_integer_sql("item ->> '$.volumeEntered'", "INT")} AS volume_entered,
           {_parse_integer_sql("item ->> '$.volume'", "INT")} AS volume,
           {_parse_integer_sql("item ->> '$.minVolume'", "INT")} AS min_volume,
           coalesce(
               (item -> '$.buy')::VARCHAR NOT IN ('null', 'false', '""', '[]', '{{}}')
               AND try_cast((item -> '$.buy')::VARCHAR AS DOUBLE) IS DISTINCT FROM 0, false
           ) AS buy,
           {_parse_price_sql("item ->> '$.price'")} AS price,
           item ->> '$.issued' AS issued_date, item ->> '$.duration' AS duration, href
    FROM chains JOIN items USING (poll_id, region_id, href)
    JOIN feed_polls USING (poll_id, region_id)
    WHERE poll_id NOT IN (SELECT poll_id FROM chains WHERE chain_status <> 'complete')
)"""

REGION_ENDPOINTS = f"""
SELECT entry_id, environment, row_number() OVER (list ORDER BY entry_id)::INT - 1 AS region_ord,
       {_parse_integer_sql("trim(region_text, ' ')", "BIGINT")} AS region_id,
       replace('{ADDRESS_TEMPLATE}', '{{}}', region_id::VARCHAR) AS start_href,
       bool_and(region_id IS NOT NULL) OVER list AS usable
FROM region_config WINDOW list AS (PARTITION BY environment)
"""

PAGE_CHECK = f"WITH {_PAGES_CTE} SELECT * EXCLUDE (body, doc) FROM pages"

PAGE_CHAIN = f"WITH RECURSIVE {CHAINS_CTE} SELECT * FROM chains"

FETCH_REGION_ORDERS = (
    f"WITH RECURSIVE {FETCHED_CTE} SELECT * EXCLUDE (href) FROM fetched"
)

ORDER_VIOLATIONS = f"WITH {_PAGES_CTE}, {_ITEMS_CTE} SELECT * FROM violations"

FEED_FIELD_PROFILE = f"""
WITH {_PAGES_CTE}, {_ITEMS_CTE}
SELECT member.key AS field_name,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
       list_contains({_FIELDS}, member.key) AS known, count(*) AS item_count,
       count(DISTINCT poll_id) AS poll_count, min(poll_id) AS first_poll, max(poll_id) AS last_poll
FROM items, LATERAL json_each(item) member WHERE json_type(item) = 'OBJECT' GROUP BY ALL
"""
