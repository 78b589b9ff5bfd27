"""DuckDB SQL equivalents of the market history reports."""

from tidebook.plans.common_sql import (
    FRAMES_CTE,
    MARKET_COLUMNS,
    QUOTES_CTE,
    STATISTIC_COLUMNS,
)

HOURLY_CANDLES = f"""
WITH {QUOTES_CTE}
SELECT {MARKET_COLUMNS}, hour_start, first(mid ORDER BY datetime) AS open_mid, max(mid) AS high_mid,
       min(mid) AS low_mid, last(mid ORDER BY datetime) AS close_mid, count(*) AS quote_count,
       last(all_volume ORDER BY datetime) AS close_volume
FROM quotes GROUP BY ALL
"""

DAILY_SPREADS = f"""
WITH {QUOTES_CTE},
weighed AS (
    SELECT *, least(coalesce(lead(datetime) OVER market - datetime, 300), 600) AS weight
    FROM quotes WINDOW market AS (PARTITION BY {MARKET_COLUMNS} ORDER BY datetime)
)
SELECT {MARKET_COLUMNS}, utc_day, sum(weight)::BIGINT AS covered_seconds,
       sum(weight * max_buy::DOUBLE) / sum(weight) AS avg_bid,
       sum(weight * min_sell::DOUBLE) / sum(weight) AS avg_ask,
       sum(weight * spread) / sum(weight) AS avg_spread,
       sum(if(max_buy >= min_sell, weight, 0))::BIGINT AS crossed_seconds
FROM weighed GROUP BY ALL
"""

MOVING_PRICE_BANDS = f"""
WITH {QUOTES_CTE}
SELECT {MARKET_COLUMNS}, datetime, mid, count(*) OVER past AS window_count, avg(mid) OVER past AS mean_mid,
       min(mid) OVER past AS low_mid, max(mid) OVER past AS high_mid,
       CASE WHEN mid > high_mid THEN 1 WHEN mid < low_mid THEN -1 ELSE 0 END AS breakout
FROM quotes
WINDOW past AS (
    PARTITION BY {MARKET_COLUMNS} ORDER BY datetime RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING
)
"""

DAILY_VOLATILITY = f"""
WITH {QUOTES_CTE},
steps AS (
    SELECT *, 1 - mid / max(mid) OVER today AS drawdown,
           CASE WHEN datetime - lag(datetime) OVER today <= 900
                THEN ln(mid / lag(mid) OVER today) END AS log_return
    FROM quotes WINDOW today AS (PARTITION BY {MARKET_COLUMNS}, utc_day ORDER BY datetime)
)
SELECT {MARKET_COLUMNS}, utc_day, count(log_return) AS return_count,
       sqrt(sum(log_return ** 2)) AS volatility,
       arg_max(mid, datetime) / arg_min(mid, datetime) AS close_ratio, max(drawdown) AS max_drawdown
FROM steps GROUP BY ALL
"""

RESAMPLE_QUOTES = f"""
WITH {FRAMES_CTE},
spans AS (
    SELECT *, least(lead(datetime) OVER market, datetime + 900) AS superseded
    FROM frames WINDOW market AS (PARTITION BY {MARKET_COLUMNS} ORDER BY datetime)
)
SELECT {MARKET_COLUMNS}, unnest(range(ceil(datetime / 300)::BIGINT * 300, superseded, 300)) AS tick,
       datetime AS source_datetime, max_buy, min_sell, all_volume
FROM spans
"""

SMOOTHED_MID = f"""
WITH RECURSIVE {QUOTES_CTE},
numbered AS MATERIALIZED (
    SELECT {MARKET_COLUMNS}, datetime, mid, row_number() OVER market AS n,
           0.5::DOUBLE ** ((datetime - lag(datetime) OVER market) / 1800) AS kept
    FROM quotes WINDOW market AS (PARTITION BY {MARKET_COLUMNS} ORDER BY datetime)
),
walk AS (
    SELECT *, mid AS smoothed FROM numbered WHERE n = 1
    UNION ALL
    SELECT q.*, q.kept * walk.smoothed + (1 - q.kept) * q.mid
    FROM numbered q JOIN walk USING ({MARKET_COLUMNS}) WHERE q.n = walk.n + 1
)
SELECT {MARKET_COLUMNS}, datetime, mid, smoothed FROM walk
"""

REGION_POOLED_HISTORY = f"""
WITH {FRAMES_CTE},
sides (type_id, region_id, datetime, buy, units, best, mean, deviation) AS (
    SELECT type_id, region_id, datetime, true, buy_volume, max_buy, buy_avg, buy_stddev FROM frames
    UNION ALL
    SELECT type_id, region_id, datetime, false, sell_volume, min_sell, sell_avg, sell_stddev
    FROM frames
),
shifted AS (
    SELECT *, (mean - min(mean) OVER pool)::DOUBLE AS above_least
    FROM sides WHERE units > 0 AND best + mean + deviation IS NOT NULL
    WINDOW pool AS (PARTITION BY type_id, region_id, datetime, buy)
),
centred AS (
    SELECT *, above_least - sum(units * above_least) OVER pool / sum(units) OVER pool AS distance
    FROM shifted WINDOW pool AS (PARTITION BY type_id, region_id, datetime, buy)
)
SELECT type_id, region_id, datetime, buy, count(*) AS station_count, sum(units)::BIGINT AS volume,
       if(buy, max(best), min(best)) AS best_price,
       sum(units * mean::DOUBLE) / sum(units) AS avg_price,
       sqrt(sum(units * (deviation::DOUBLE ** 2 + distance ** 2)) / sum(units)) AS price_stddev
FROM centred GROUP BY type_id, region_id, datetime, buy
"""

REGION_PRICE_INDEX = f"""
WITH {QUOTES_CTE},
closes AS (SELECT {MARKET_COLUMNS}, hour_start, arg_max(mid, datetime) AS mid FROM quotes GROUP BY ALL),
links AS (
    SELECT region_id, hour_start, count(previous.mid) AS matched_count,
           coalesce(exp(avg(ln(closes.mid / previous.mid))), 1) AS hour_ratio
    FROM closes
    LEFT JOIN (SELECT * REPLACE (hour_start + 3600 AS hour_start) FROM closes) previous
    USING ({MARKET_COLUMNS}, hour_start)
    GROUP BY ALL
)
SELECT *, 100 * product(hour_ratio) OVER (PARTITION BY region_id ORDER BY hour_start) AS price_index
FROM links
"""

HUB_CORRELATION = f"""
WITH {QUOTES_CTE},
hubs AS (
    SELECT {MARKET_COLUMNS} FROM quotes GROUP BY {MARKET_COLUMNS}
    QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY count(*) DESC, {MARKET_COLUMNS}) = 1
)
SELECT type_id, own.region_id, own.station_id, hub.region_id AS hub_region_id,
       hub.station_id AS hub_station_id, count(*) AS pair_count,
       avg(own.mid / hub.mid) AS mean_ratio,
       CASE WHEN count(DISTINCT own.mid) > 1 AND count(DISTINCT hub.mid) > 1
            THEN corr(own.mid, hub.mid) END AS correlation
FROM (FROM quotes ANTI JOIN hubs USING ({MARKET_COLUMNS})) own
JOIN (FROM quotes SEMI JOIN hubs USING ({MARKET_COLUMNS})) hub USING (type_id, datetime)
GROUP BY ALL HAVING count(*) >= 10
"""

HISTORY_GAPS = """
WITH polls AS (
    SELECT region_id, datetime, list(DISTINCT type_id || '/' || station_id) AS markets
    FROM market_history GROUP BY ALL
)
SELECT region_id, lag(datetime) OVER region AS gap_start, datetime AS gap_end,
       (gap_end - gap_start) // 300 - 1 AS missed_polls,
       len(list_intersect(markets, lag(markets) OVER region)) AS market_count
FROM polls WINDOW region AS (PARTITION BY region_id ORDER BY datetime)
QUALIFY gap_end - gap_start >= 600
"""

HISTORY_AUDIT = f"""
WITH {FRAMES_CTE},
stored AS (SELECT {MARKET_COLUMNS}, datetime, count(*) AS times FROM market_history GROUP BY ALL)
SELECT region_id, utc_day, sum(times)::BIGINT AS row_count, row_count - count(*) AS copy_count,
       count(*) FILTER (list_count([{STATISTIC_COLUMNS}]) < 13) AS null_count,
       count(*) FILTER (buy_volume::HUGEINT + sell_volume <> all_volume) AS volume_errors,
       count(*) FILTER (buy_count::HUGEINT + sell_count <> all_count) AS count_errors,
       count(*) FILTER (buy_avg > max_buy OR sell_avg < min_sell) AS price_errors
FROM frames JOIN stored USING ({MARKET_COLUMNS}, datetime) GROUP BY region_id, utc_day
"""
