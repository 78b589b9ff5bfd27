"""DuckDB SQL reference queries for the iterative estimators and models, excluding predictions."""

from tidebook.plans.common_sql import (
    MARKET_COLUMNS,
    QUOTES_CTE,
    SNAPSHOTS_CTE,
    TRADABLE_CTE,
)

CLIPPED_FAIR_PRICE = f"""
WITH RECURSIVE {TRADABLE_CTE},
remaining AS (
    SELECT 0 AS step, type_id, buy, price, volume FROM tradable
    UNION ALL
    SELECT step + 1, type_id, buy, price, volume
    FROM (
        SELECT *, abs(price::DOUBLE - mean) > 1e-6 * mean + 3 * sqrt(
            sum(volume * (price::DOUBLE - mean) ** 2) OVER (PARTITION BY type_id, buy) / total
        ) AS far
        FROM (
            SELECT *, sum(volume) OVER side AS total,
                   sum(volume * price::DOUBLE) OVER side / total AS mean
            FROM remaining WINDOW side AS (PARTITION BY type_id, buy)
        )
    )
    QUALIFY NOT far AND bool_or(far) OVER (PARTITION BY type_id, buy)
)
SELECT type_id, buy, max(count(*)) OVER side AS order_count, count(*) AS kept_count,
       step AS round_count, sum(volume * price::DOUBLE) / sum(volume) AS fair_price,
       min(price) AS low_price, max(price) AS high_price
FROM remaining GROUP BY type_id, buy, step WINDOW side AS (PARTITION BY type_id, buy)
QUALIFY step = max(step) OVER side
"""

STATION_PRICE_LEVELS = f"""
WITH RECURSIVE {TRADABLE_CTE},
sweeps AS (
    SELECT 0 AS sweep, {MARKET_COLUMNS}, ln(min(price)::DOUBLE) AS observed, 0::DOUBLE AS station_effect
    FROM tradable WHERE NOT buy AND station_id IS NOT NULL GROUP BY {MARKET_COLUMNS}
    UNION ALL
    SELECT sweep + 1, {MARKET_COLUMNS}, observed,
           avg(observed - type_effect) OVER (PARTITION BY region_id, station_id)
    FROM (
        SELECT *, avg(observed - station_effect) OVER (PARTITION BY type_id) AS type_effect
        FROM sweeps WHERE sweep < 10
    )
)
SELECT region_id, station_id, count(*) AS type_count, exp(any_value(station_effect)) AS price_level
FROM sweeps WHERE sweep = 10 GROUP BY ALL
"""

FORECAST_EXAMPLES = f"""
WITH {QUOTES_CTE},
closes AS (SELECT {MARKET_COLUMNS}, hour_start, arg_max(mid, datetime) AS mid FROM quotes GROUP BY ALL)
SELECT {MARKET_COLUMNS}, hour_start, previous.mid AS previous_mid, closes.mid AS actual_mid
FROM closes JOIN (SELECT * REPLACE (hour_start + 3600 AS hour_start) FROM closes) previous
USING ({MARKET_COLUMNS}, hour_start)
WHERE hour_start >= (SELECT epoch(max(utc_day)) FROM quotes)
"""

FILL_EXAMPLES = f"""
WITH {SNAPSHOTS_CTE},
held_out AS (
    SELECT poll_id FROM raw_polls GROUP BY poll_id
    QUALIFY row_number() OVER (ORDER BY poll_id DESC) <= ceil(count(*) OVER () / 4)
)
SELECT poll_id, id, region_id, coalesce(next_volume < volume, false) AS filled
FROM snapshots
SEMI JOIN held_out USING (poll_id)
SEMI JOIN (SELECT region_id, n - 1 AS n FROM markers) USING (region_id, n)
LEFT JOIN (SELECT region_id, id, n - 1 AS n, volume AS next_volume FROM snapshots)
USING (region_id, id, n)
WHERE price > 0 AND volume > 0
"""

MARKET_FEATURES = f"""
WITH {QUOTES_CTE}
SELECT {MARKET_COLUMNS}, ln(avg(mid)) AS log_price, avg(spread) AS avg_spread, ln(count(*)) AS log_quotes,
       count(DISTINCT (max_buy, min_sell)) / count(*) AS variety
FROM quotes GROUP BY ALL HAVING count(*) >= 10
"""
