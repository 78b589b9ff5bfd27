"""DuckDB SQL for the poll cycle, using a recursive CTE that applies polls one at a time."""

from tidebook.plans.book_sql import MARKET_REPORT
from tidebook.plans.common_sql import (
    BOOK_COLUMNS,
    MARKET_COLUMNS,
    STATISTIC_COLUMNS,
    build_frame_sql,
)
from tidebook.plans.feed_sql import CHAINS_CTE, FETCHED_CTE

# The `clashes` CTE lists each poll's potential key conflicts: an earlier poll (null for the initial
# book) that has one of the same order ids in a region this poll does not cover, along with the
# intervening polls that would have replaced that region.
_POLL_CYCLE_CTE = f"""{FETCHED_CTE},
kept AS MATERIALIZED (
    FROM fetched QUALIFY row_number() OVER (
        PARTITION BY poll_id, id ORDER BY region_ord, region_id, page_no, item_pos
    ) = 1
),
frames AS MATERIALIZED ({build_frame_sql("kept", f"poll_id, {MARKET_COLUMNS}")}),
holdings AS (
    SELECT poll_id AS holder, region_id, id FROM kept
    UNION ALL
    SELECT NULL, region_id, id FROM order_book
),
listings AS (SELECT region_id, list(poll_id) AS polls FROM feed_polls GROUP BY ALL),
clashes AS (
    SELECT poll_id, list(DISTINCT {{
        holder: holder,
        clearing: [p FOR p IN coalesce(polls, []) IF p < poll_id AND coalesce(p > holder, true)]
    }}) AS clashes
    FROM (SELECT poll_id, id FROM kept) JOIN holdings USING (id)
    LEFT JOIN listings USING (region_id)
    WHERE coalesce(holder < poll_id, true) AND NOT list_contains(coalesce(polls, []), poll_id)
    GROUP BY poll_id
),
polls AS MATERIALIZED (
    SELECT poll_id, region_count, row_number() OVER (ORDER BY poll_id) AS n, clashes,
           poll_id IN (SELECT poll_id FROM chains WHERE chain_status <> 'complete') AS bad_feed,
           poll_id IN (
               SELECT poll_id FROM violations
               SEMI JOIN kept USING (poll_id, region_id, href, item_pos)
               UNION
               SELECT poll_id FROM violations SEMI JOIN chains USING (poll_id, region_id, href)
               WHERE problem = 'missing'
           ) AS bad_order,
           poll_id IN (SELECT poll_id FROM frames WHERE overflow) AS overflow
    FROM (SELECT poll_id, count(*) AS region_count FROM feed_polls GROUP BY ALL)
    LEFT JOIN clashes USING (poll_id)
),
turns AS (
    SELECT 0::BIGINT AS n, NULL::VARCHAR AS reason, []::BIGINT[] AS applied
    UNION ALL
    SELECT n, verdict, if(verdict IS NULL, list_append(applied, poll_id), applied)
    FROM (
        SELECT polls.n, poll_id, applied,
               CASE WHEN bad_feed THEN 'bad_feed' WHEN bad_order THEN 'bad_order'
                    WHEN list_bool_or([
                        (c.holder IS NULL OR list_contains(applied, c.holder))
                        AND NOT list_has_any(applied, c.clearing) FOR c IN clashes
                    ]) THEN 'key_conflict'
                    WHEN overflow THEN 'overflow' END AS verdict
        FROM turns JOIN polls ON polls.n = turns.n + 1
    )
),
outcomes AS (
    SELECT poll_id, reason IS NULL AS ok, reason, region_count FROM polls JOIN turns USING (n)
),
accepted AS (FROM feed_polls SEMI JOIN (FROM outcomes WHERE ok) USING (poll_id)),
book AS (
    SELECT {BOOK_COLUMNS}, poll_id
    FROM kept JOIN (SELECT region_id, max(poll_id) AS poll_id FROM accepted GROUP BY ALL)
    USING (poll_id, region_id)
    UNION ALL
    SELECT {BOOK_COLUMNS}, NULL FROM order_book ANTI JOIN accepted USING (region_id)
),
history AS (
    SELECT poll_id, {MARKET_COLUMNS}, floor(frame_time + 0.5)::BIGINT AS datetime, {STATISTIC_COLUMNS}
    FROM frames JOIN accepted USING (poll_id, region_id)
)"""

POLL_OUTCOMES = f"""
WITH RECURSIVE {_POLL_CYCLE_CTE}
SELECT poll_id, ok, reason, region_count,
       CASE WHEN ok THEN count(DISTINCT id) END AS kept_count,
       count(id) - kept_count AS duplicate_count
FROM outcomes LEFT JOIN fetched USING (poll_id) GROUP BY poll_id, ok, reason, region_count
"""

REFRESH_ORDER_BOOK = f"WITH RECURSIVE {_POLL_CYCLE_CTE} SELECT * FROM book"
STREAM_CURRENT_BOOK = REFRESH_ORDER_BOOK

RECORD_POLL_HISTORY = f"WITH RECURSIVE {_POLL_CYCLE_CTE} SELECT * FROM history"
STREAM_HISTORY_FRAMES = RECORD_POLL_HISTORY

REGION_HEALTH = f"""
WITH RECURSIVE {_POLL_CYCLE_CTE},
yields AS (
    SELECT poll_id, region_id, count(kept.id) AS orders, count(fetched.id) - orders AS duplicates
    FROM accepted LEFT JOIN fetched USING (poll_id, region_id)
    LEFT JOIN kept USING (poll_id, region_id, page_no, item_pos) GROUP BY poll_id, region_id
)
SELECT region_id, count(*) AS poll_count, count(orders) AS accepted_count,
       count(*) FILTER (chain_status <> 'complete') AS broken_count,
       max(yields.poll_id) AS last_poll, sum(orders)::BIGINT AS kept_count,
       sum(duplicates)::BIGINT AS duplicate_count
FROM chains LEFT JOIN yields USING (poll_id, region_id) WHERE page_no = 0 GROUP BY region_id
"""

SCANNER_RESTART = f"""
WITH RECURSIVE {_POLL_CYCLE_CTE}
SELECT poll_id, region_id, ok, coalesce(frame_rows, 0) AS frame_rows,
       coalesce(framed_orders, 0)::BIGINT AS framed_orders, coalesce(book_rows, 0) AS book_rows
FROM feed_polls JOIN outcomes USING (poll_id)
LEFT JOIN (
    SELECT poll_id, region_id, count(*) AS frame_rows, sum(all_count) AS framed_orders
    FROM history GROUP BY ALL
) USING (poll_id, region_id)
LEFT JOIN (SELECT poll_id, region_id, count(*) AS book_rows FROM book GROUP BY ALL)
USING (poll_id, region_id)
"""

_STORED_TABLES_CTE = f"""{_POLL_CYCLE_CTE},
whole_history AS (
    SELECT {MARKET_COLUMNS}, datetime, all_volume, max_buy, min_sell FROM market_history
    UNION ALL
    SELECT {MARKET_COLUMNS}, datetime, all_volume, max_buy, min_sell FROM history
)"""

STORED_MARKET_REPORT = f"""
WITH RECURSIVE {_STORED_TABLES_CTE}
FROM (WITH order_book AS (FROM book), market_history AS (FROM whole_history) FROM ({MARKET_REPORT}))
"""

STORAGE_VACUUM = f"""
WITH RECURSIVE {_STORED_TABLES_CTE}
SELECT table_name, region_id, count(*) AS rows_before, count(*) AS rows_after,
       count(*) AS stored_rows, sum(volume)::BIGINT AS volume_sum
FROM (
    SELECT 'order_book' AS table_name, region_id, volume FROM book
    UNION ALL
    SELECT 'market_history', region_id, all_volume FROM whole_history
)
GROUP BY ALL
"""

STREAM_LAND_POLLS = f"""
WITH RECURSIVE {CHAINS_CTE}
SELECT poll_id, region_id, floor(frame_time + 0.5)::BIGINT AS datetime, count(status) AS page_count,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM feed_polls JOIN chains USING (poll_id, region_id)
LEFT JOIN pages USING (poll_id, region_id, href) GROUP BY ALL
"""
