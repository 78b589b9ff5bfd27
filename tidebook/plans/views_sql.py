"""DuckDB SQL for the expected contents of the streaming views after all input is processed."""

from tidebook.plans.common_sql import (
    FRAMES_CTE,
    DEDUPLICATED_CTE,
    MARKET_COLUMNS,
    QUOTES_CTE,
)

STREAM_ORDER_DEDUP = f"""
WITH {DEDUPLICATED_CTE}
SELECT poll_id, region_id, count(*) AS order_count, count(*) FILTER (buy) AS buy_count,
       sum(coalesce(volume, 0))::BIGINT AS volume
FROM kept GROUP BY ALL
"""

STREAM_ORDER_STATE = f"""
WITH {DEDUPLICATED_CTE}
SELECT id, last(region_id ORDER BY poll_id) AS region_id, min(poll_id) AS first_poll,
       max(poll_id) AS last_poll, count(*) AS poll_count,
       first(price ORDER BY poll_id) AS first_price, last(price ORDER BY poll_id) AS last_price,
       first(volume ORDER BY poll_id) AS first_volume, last(volume ORDER BY poll_id) AS last_volume
FROM kept GROUP BY id
"""

STREAM_LATE_PAGES = """
WITH matched AS (
    SELECT *, (floor(epoch(landed_at)) - floor(frame_time))::BIGINT AS delay
    FROM feed_polls FULL JOIN (SELECT DISTINCT * FROM feed_pages) USING (poll_id, region_id)
)
SELECT poll_id, region_id, count(frame_time) > 0 AS has_marker, count(href) AS page_count,
       count(*) FILTER (delay > 0) AS late_count, max(delay) AS max_delay
FROM matched GROUP BY ALL
"""

STREAM_LATEST_QUOTES = f"""
SELECT {MARKET_COLUMNS}, datetime, max_buy, min_sell, buy_volume, sell_volume, min_sell - max_buy AS spread
FROM market_history QUALIFY row_number() OVER (PARTITION BY {MARKET_COLUMNS} ORDER BY datetime DESC) = 1
"""

STREAM_SLIDING_LIQUIDITY = f"""
WITH {QUOTES_CTE}
SELECT type_id, (floor(datetime / 900)::BIGINT - back) * 900 AS window_start,
       count(*) AS quote_count, avg(spread) AS avg_spread, max(all_volume) AS peak_volume
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM quotes) GROUP BY ALL
"""

STREAM_PRICE_ALERTS = f"""
WITH {QUOTES_CTE},
steps AS (
    SELECT *, lag(datetime) OVER market AS previous_datetime, lag(mid) OVER market AS previous_mid,
           lag(max_buy + min_sell) OVER market AS previous_sum
    FROM quotes WINDOW market AS (PARTITION BY {MARKET_COLUMNS} ORDER BY datetime)
)
SELECT {MARKET_COLUMNS}, datetime, previous_datetime, mid, previous_mid, mid / previous_mid AS price_ratio
FROM steps
WHERE datetime - previous_datetime <= 900
  AND abs(max_buy + min_sell - previous_sum) * 10 > previous_sum
"""

STREAM_MARKET_SESSIONS = f"""
WITH {FRAMES_CTE},
steps AS (
    SELECT *, datetime - lag(datetime) OVER (PARTITION BY {MARKET_COLUMNS} ORDER BY datetime) AS step
    FROM frames
),
numbered AS (
    SELECT *, count(*) FILTER (step > 900) OVER (PARTITION BY {MARKET_COLUMNS} ORDER BY datetime) AS session
    FROM steps
)
SELECT {MARKET_COLUMNS}, min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       count(*) AS frame_count, max(all_count) AS peak_count
FROM numbered GROUP BY {MARKET_COLUMNS}, session
"""
