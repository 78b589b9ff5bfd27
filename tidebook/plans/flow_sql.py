"""DuckDB SQL equivalents of the order flow reports."""

from tidebook.plans.common_sql import MARKET_COLUMNS, SNAPSHOTS_CTE
from tidebook.plans.tables_sql import REGION_REPLACE

ORDER_CHANGES = f"""
WITH {SNAPSHOTS_CTE},
compared AS (
    SELECT region_id, n, id,
           CASE WHEN older.poll_id IS NULL THEN 'opened' WHEN newer.poll_id IS NULL THEN 'closed'
                WHEN older.price IS DISTINCT FROM newer.price THEN 'repriced'
                WHEN older.volume IS DISTINCT FROM newer.volume THEN 'resized' END AS change_kind,
           older.price AS old_price, newer.price AS new_price,
           older.volume AS old_volume, newer.volume AS new_volume
    FROM (SELECT * REPLACE (n + 1 AS n) FROM snapshots) older
    FULL JOIN snapshots newer USING (region_id, n, id)
)
SELECT poll_id, region_id, id, change_kind, old_price, new_price, old_volume, new_volume
FROM compared JOIN markers USING (region_id, n) WHERE n > 1 AND change_kind IS NOT NULL
"""

ORDER_VERSIONS = f"""
WITH {SNAPSHOTS_CTE},
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY region_id, id, price, volume ORDER BY n) AS island
    FROM snapshots
),
runs AS (
    SELECT region_id, id, price, volume, island, min(n) AS began, count(*) AS snapshot_count
    FROM islands GROUP BY ALL
)
SELECT runs.region_id, id, opening.poll_id AS from_poll, closing.poll_id AS to_poll,
       opening.taken_at AS valid_from, closing.taken_at AS valid_to, snapshot_count, price, volume
FROM runs
JOIN markers opening ON opening.region_id = runs.region_id AND opening.n = began
LEFT JOIN markers closing
  ON closing.region_id = runs.region_id AND closing.n = began + snapshot_count
"""

BOOK_AT_POLL = f"""
WITH past AS (
    FROM raw_polls WHERE poll_id <= (
        SELECT coalesce(max(poll_id) FILTER (frame_time <= newest - 3600), min(poll_id))
        FROM (SELECT *, max(frame_time) OVER () AS newest FROM raw_polls)
    )
)
FROM (WITH raw_polls AS (FROM past) FROM ({REGION_REPLACE}))
"""

INFERRED_TRADES = f"""
WITH {SNAPSHOTS_CTE},
trades AS (
    SELECT older.*, older.volume::BIGINT - newer.volume AS fall
    FROM snapshots older JOIN snapshots newer USING (region_id, id) WHERE newer.n = older.n + 1
)
SELECT {MARKET_COLUMNS}, buy, count(*) AS trade_count, sum(fall)::BIGINT AS quantity,
       sum(fall * price) AS turnover, turnover / quantity AS avg_price
FROM trades WHERE fall > 0 AND price IS NOT NULL AND type_id IS NOT NULL GROUP BY {MARKET_COLUMNS}, buy
"""

BEST_PRICE_CONTESTS = f"""
WITH {SNAPSHOTS_CTE},
leaders AS (
    SELECT {MARKET_COLUMNS}, buy, n, id, price FROM snapshots
    WHERE price > 0 AND volume > 0 AND type_id IS NOT NULL AND station_id IS NOT NULL
    WINDOW side AS (PARTITION BY {MARKET_COLUMNS}, buy, n ORDER BY if(buy, -price, price), id)
    QUALIFY row_number() OVER side = 1
)
SELECT {MARKET_COLUMNS}, buy, count(*) AS snapshot_count, count(DISTINCT newer.id) AS leader_count,
       count(*) FILTER (newer.id <> older.id) AS lead_changes,
       count(*) FILTER (
           newer.id <> older.id AND if(buy, newer.price > older.price, newer.price < older.price)
       ) AS undercuts
FROM leaders newer
LEFT JOIN (SELECT * REPLACE (n + 1 AS n) FROM leaders) older USING ({MARKET_COLUMNS}, buy, n)
GROUP BY ALL
"""

ORDER_SURVIVAL = f"""
WITH {SNAPSHOTS_CTE},
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY region_id, id ORDER BY n) AS island FROM snapshots
),
spells AS (
    SELECT region_id, arg_min(buy, n) AS buy, count(*) AS length, max(n) < max(last_n) AS ended
    FROM islands
    JOIN (SELECT region_id, max(n) AS last_n FROM markers GROUP BY ALL) USING (region_id)
    GROUP BY region_id, id, island HAVING min(n) > 1
),
ages AS (
    SELECT region_id, buy, age::INT AS age, count(*) AS at_risk,
           count(*) FILTER (ended AND age = length) AS ended_count
    FROM (SELECT *, unnest(range(1, length + 1)) AS age FROM spells) GROUP BY ALL
)
SELECT *, product(1 - ended_count / at_risk) OVER (PARTITION BY region_id, buy ORDER BY age)
              AS survival
FROM ages
"""
