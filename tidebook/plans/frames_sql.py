"""DuckDB SQL equivalents of the jobs that compute and maintain history frames."""

from tidebook.plans.common_sql import (
    VALID_ORDERS_CTE,
    FRAMES_CTE,
    MARKET_COLUMNS,
    STATISTIC_COLUMNS,
    build_frame_sql,
)
from tidebook.plans.feed_sql import REGION_ENDPOINTS
from tidebook.plans.snapshot import BOOK_TIME

HISTORY_FRAME = f"""
SELECT {MARKET_COLUMNS}, {BOOK_TIME}::BIGINT AS datetime, {STATISTIC_COLUMNS}
FROM ({build_frame_sql("order_book", MARKET_COLUMNS)})
"""

CONFIGURED_FRAMES = f"""
SELECT environment, {MARKET_COLUMNS}, datetime, {STATISTIC_COLUMNS}
FROM (SELECT DISTINCT environment, region_id FROM ({REGION_ENDPOINTS}) WHERE usable)
JOIN ({HISTORY_FRAME}) USING (region_id)
"""

BACKFILL_HISTORY = f"""
WITH {VALID_ORDERS_CTE}
SELECT poll_id, {MARKET_COLUMNS}, floor(frame_time + 0.5)::BIGINT AS datetime, {STATISTIC_COLUMNS}
FROM ({build_frame_sql("clean_orders", f"poll_id, {MARKET_COLUMNS}")}) JOIN raw_polls USING (poll_id, region_id)
QUALIFY NOT bool_or(overflow) OVER (PARTITION BY poll_id)
"""

HISTORY_RESTATE = f"""
WITH on_time AS (
    SELECT raw_orders.* FROM raw_orders LEFT JOIN raw_polls USING (poll_id, region_id)
    WHERE coalesce(floor(epoch(landed_at)) <= floor(frame_time), true)
),
was AS (WITH raw_orders AS (FROM on_time) FROM ({BACKFILL_HISTORY})),
now AS ({BACKFILL_HISTORY})
SELECT poll_id, {MARKET_COLUMNS},
       CASE WHEN was.all_count IS NULL THEN 'insert' WHEN now.all_count IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       was.all_count AS old_all_count, now.all_count AS new_all_count,
       was.all_volume AS old_all_volume, now.all_volume AS new_all_volume,
       was.max_buy AS old_max_buy, now.max_buy AS new_max_buy,
       was.min_sell AS old_min_sell, now.min_sell AS new_min_sell
FROM was FULL JOIN now USING (poll_id, {MARKET_COLUMNS})
WHERE (was.all_count, was.all_volume, was.max_buy, was.min_sell)
      IS DISTINCT FROM (now.all_count, now.all_volume, now.max_buy, now.min_sell)
"""

HISTORY_APPEND = f"""
WITH {FRAMES_CTE}
SELECT region_id, datetime, count(*) AS row_count, sum(all_volume)::BIGINT AS all_volume,
       sum(all_count)::BIGINT AS all_count
FROM frames GROUP BY ALL
"""

HISTORY_COMPACT = f"""
WITH {FRAMES_CTE},
steps AS (
    SELECT *, coalesce(datetime - lag(datetime) OVER market > 600, true)
              OR [{STATISTIC_COLUMNS}] IS DISTINCT FROM lag([{STATISTIC_COLUMNS}]) OVER market AS starts
    FROM frames WINDOW market AS (PARTITION BY {MARKET_COLUMNS} ORDER BY datetime)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {MARKET_COLUMNS} ORDER BY datetime) AS run
    FROM steps
)
SELECT {MARKET_COLUMNS}, min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       count(*) AS frame_count, {STATISTIC_COLUMNS}
FROM numbered GROUP BY {MARKET_COLUMNS}, run, {STATISTIC_COLUMNS}
"""

HISTORY_RETENTION = f"""
WITH {FRAMES_CTE}
SELECT {MARKET_COLUMNS}, datetime, {STATISTIC_COLUMNS} FROM frames
QUALIFY datetime >= max(hour_start) OVER () - 86400
     OR datetime = max(datetime) OVER (PARTITION BY {MARKET_COLUMNS}, hour_start)
"""
