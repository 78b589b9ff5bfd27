"""DuckDB SQL reference queries for the order book reports."""

from tidebook.plans.common_sql import (
    FRAMES_CTE,
    MARKET_COLUMNS,
    TRADABLE_CTE,
    build_side_stats_sql,
)
from tidebook.plans.snapshot import BOOK_TIME

_PARSED_DATES_CTE = """
dated AS (
    SELECT *, try_strptime(issued_date, '%Y-%m-%dT%H:%M:%S') AS parsed,
           CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S') = issued_date AND year(parsed) > 0
                THEN epoch(parsed)::BIGINT END AS issued
    FROM order_book
)"""

SIDE_STATS = f"""
SELECT {MARKET_COLUMNS}, buy, order_count, volume, best_price,
       round(mean, 4) AS avg_price, round(deviation, 4) AS price_stddev
FROM ({build_side_stats_sql("order_book", MARKET_COLUMNS)})
"""

MARKET_COVERAGE = f"""
WITH markets AS (
    SELECT {MARKET_COLUMNS}, count(*) AS orders, sum(volume) AS units,
           CASE WHEN station_id IS NULL THEN 'no_station'
                WHEN count(DISTINCT buy) = 2 THEN 'two_sided'
                WHEN bool_or(buy) THEN 'buy_only' ELSE 'sell_only' END AS kind
    FROM order_book GROUP BY {MARKET_COLUMNS}
)
SELECT region_id, kind, count(*) AS market_count, sum(orders)::BIGINT AS order_count,
       sum(units)::BIGINT AS volume,
       sum(orders) / sum(sum(orders)) OVER (PARTITION BY region_id) AS order_share
FROM markets GROUP BY region_id, kind
"""

MARKET_ROLLUP = f"""
SELECT ['station', 'region', NULL, 'type'][grouping(region_id, station_id) + 1] AS grain, {MARKET_COLUMNS},
       count(*) AS order_count,
       coalesce(sum(volume) FILTER (buy), 0)::BIGINT AS buy_volume,
       coalesce(sum(volume) FILTER (NOT buy), 0)::BIGINT AS sell_volume,
       max(price) FILTER (buy) AS max_buy, min(price) FILTER (NOT buy) AS min_sell,
       min_sell::DOUBLE - max_buy::DOUBLE AS spread,
       sum(volume * price::DOUBLE) / nullif(sum(volume), 0) AS avg_price
FROM order_book GROUP BY type_id, ROLLUP (region_id, station_id)
"""

TOP_MARKETS = f"""
WITH {TRADABLE_CTE},
markets AS (
    SELECT {MARKET_COLUMNS}, count(*) AS order_count, sum(volume * price::DOUBLE) AS open_value
    FROM tradable WHERE station_id IS NOT NULL GROUP BY ALL
)
SELECT region_id,
       row_number() OVER (region ORDER BY open_value DESC, type_id, station_id)::INT AS rank_no,
       type_id, station_id, order_count, open_value,
       open_value / sum(open_value) OVER region AS value_share
FROM markets WINDOW region AS (PARTITION BY region_id) QUALIFY rank_no <= 10
"""

ORDER_EXPIRY = f"""
WITH {_PARSED_DATES_CTE},
expiring AS (
    SELECT *, CASE WHEN regexp_full_match(duration, '[0-9]{{1,5}}')
                   THEN issued + try_cast(duration AS BIGINT) * 86400 END AS expiry,
           (expiry - {BOOK_TIME}) / 86400 AS days_left
    FROM dated
)
SELECT region_id, buy,
       CASE WHEN expiry IS NULL THEN 'unreadable' WHEN days_left <= 0 THEN 'expired'
            WHEN days_left <= 1 THEN 'day' WHEN days_left <= 7 THEN 'week'
            WHEN days_left <= 30 THEN 'month' ELSE 'later' END AS bucket,
       count(*) AS order_count, sum(volume)::BIGINT AS volume, min(expiry) AS first_expiry
FROM expiring GROUP BY ALL
"""

DEPTH_LADDER = f"""
WITH {TRADABLE_CTE},
levels AS (
    SELECT {MARKET_COLUMNS}, buy, price, count(*) AS order_count, sum(volume)::BIGINT AS volume
    FROM tradable WHERE station_id IS NOT NULL GROUP BY ALL
)
SELECT {MARKET_COLUMNS}, buy, row_number() OVER side::INT AS level_no, price, order_count, volume,
       sum(volume) OVER side::BIGINT AS cum_volume,
       sum(volume * price::DOUBLE) OVER side AS cum_value
FROM levels WINDOW side AS (PARTITION BY {MARKET_COLUMNS}, buy ORDER BY if(buy, -price, price))
"""

WEIGHTED_PRICE_QUANTILES = f"""
WITH {TRADABLE_CTE},
ranked AS (
    SELECT *, 100 * sum(volume) OVER (side ORDER BY price) AS reached,
           sum(volume) OVER side AS total
    FROM tradable WINDOW side AS (PARTITION BY type_id, region_id, buy)
)
SELECT type_id, region_id, buy, sum(volume)::BIGINT AS volume,
       min(price) FILTER (reached >= 5 * total) AS p05,
       min(price) FILTER (reached >= 25 * total) AS p25,
       min(price) FILTER (reached >= 50 * total) AS p50,
       min(price) FILTER (reached >= 75 * total) AS p75,
       min(price) FILTER (reached >= 95 * total) AS p95
FROM ranked GROUP BY ALL
"""

FILL_COST = f"""
WITH {TRADABLE_CTE},
queue AS (
    SELECT *, (sum(volume) OVER side + 19) // 20 AS wanted,
           sum(volume) OVER (side ORDER BY if(buy, -price, price), id) - volume AS ahead,
           least(volume, wanted - ahead) AS taken
    FROM tradable WINDOW side AS (PARTITION BY type_id, region_id, buy)
)
SELECT type_id, region_id, buy, wanted::BIGINT AS quantity, arg_min(price, ahead) AS best_price,
       arg_max(price, ahead) AS worst_price, count(DISTINCT price) AS level_count,
       sum(taken * price::DOUBLE) / sum(taken) AS avg_price
FROM queue WHERE taken > 0 GROUP BY ALL
"""

CROSSED_MARKETS = f"""
WITH {TRADABLE_CTE},
curves AS (
    SELECT {MARKET_COLUMNS}, max(price) FILTER (buy) OVER market AS max_buy,
           min(price) FILTER (NOT buy) OVER market AS min_sell, price AS clearing_price,
           sum(if(buy, volume, 0)) OVER (market ORDER BY price DESC)::BIGINT AS demand_volume,
           sum(if(buy, 0, volume)) OVER (market ORDER BY price)::BIGINT AS supply_volume,
           least(demand_volume, supply_volume) AS tradable_volume
    FROM tradable WHERE station_id IS NOT NULL WINDOW market AS (PARTITION BY {MARKET_COLUMNS})
)
SELECT * FROM curves WHERE max_buy >= min_sell
QUALIFY row_number() OVER (PARTITION BY {MARKET_COLUMNS} ORDER BY tradable_volume DESC, clearing_price) = 1
"""

STATION_ARBITRAGE = f"""
WITH {TRADABLE_CTE},
best AS (
    SELECT {MARKET_COLUMNS}, buy, price, sum(volume)::BIGINT AS volume
    FROM tradable WHERE station_id IS NOT NULL GROUP BY {MARKET_COLUMNS}, buy, price
    QUALIFY row_number() OVER (PARTITION BY {MARKET_COLUMNS}, buy ORDER BY if(buy, -price, price)) = 1
)
SELECT b.type_id, b.region_id, b.station_id, s.region_id AS source_region_id,
       s.station_id AS source_station_id, b.price AS bid, s.price AS ask,
       least(b.volume, s.volume) AS quantity, quantity * (bid::DOUBLE - ask::DOUBLE) AS profit
FROM best b JOIN best s USING (type_id)
WHERE b.buy AND NOT s.buy AND b.price > s.price
  AND (b.region_id <> s.region_id OR b.station_id <> s.station_id)
QUALIFY row_number() OVER (
    PARTITION BY b.type_id, b.region_id, b.station_id ORDER BY s.price, s.region_id, s.station_id
) = 1
"""

FAR_OFF_ORDERS = f"""
WITH {TRADABLE_CTE},
medians AS (
    SELECT type_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM tradable GROUP BY type_id HAVING count(*) >= 5
)
SELECT id, {MARKET_COLUMNS}, buy, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM tradable JOIN medians USING (type_id)
WHERE price::DOUBLE > 5 * median_price::DOUBLE OR 5 * price::DOUBLE < median_price::DOUBLE
"""

QUOTES_AT_ISSUE = f"""
WITH {_PARSED_DATES_CTE}, {FRAMES_CTE}
SELECT id, {MARKET_COLUMNS}, buy, datetime, issued - datetime AS age_seconds, max_buy, min_sell,
       CASE WHEN if(buy, max_buy, min_sell) > 0
            THEN price::DOUBLE / if(buy, max_buy, min_sell)::DOUBLE END AS price_ratio
FROM dated JOIN frames USING ({MARKET_COLUMNS})
WHERE issued - datetime BETWEEN 0 AND 3600
QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime DESC) = 1
"""

MARKET_REPORT = f"""
WITH present AS (
    SELECT {MARKET_COLUMNS}, count(*) AS orders, max(price) FILTER (buy) AS best_bid,
           min(price) FILTER (NOT buy) AS best_ask
    FROM order_book GROUP BY ALL
),
mids AS (
    SELECT *, if(max_buy > 0 AND min_sell > 0, (max_buy + min_sell)::DOUBLE / 2, NULL) AS mid
    FROM market_history
),
past AS (
    SELECT {MARKET_COLUMNS}, count(DISTINCT datetime) AS times, max(datetime) AS last_datetime,
           any_value(mid ORDER BY datetime, mid) AS open_mid, max(mid) AS high_mid,
           min(mid) AS low_mid, any_value(mid ORDER BY datetime DESC, mid) AS close_mid
    FROM mids GROUP BY ALL
)
SELECT {MARKET_COLUMNS}, coalesce(orders, 0) AS order_count, best_bid, best_ask,
       coalesce(times, 0) AS frame_count, last_datetime, open_mid, high_mid, low_mid, close_mid
FROM present FULL JOIN past USING ({MARKET_COLUMNS}) WHERE station_id IS NOT NULL
"""
