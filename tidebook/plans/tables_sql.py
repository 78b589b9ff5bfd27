"""DuckDB SQL for the jobs on the stored order book and history tables."""

from tidebook.plans.common_sql import BOOK_COLUMNS, VALID_ORDERS_CTE, STATISTIC_COLUMNS

RESET_TABLES = """
WITH loaded (table_name, column_count, rows_before) AS (
    SELECT 'order_book', 11, count(*) FROM order_book
    UNION ALL
    SELECT 'market_history', 17, count(*) FROM market_history
)
SELECT 'production' AS environment, *, rows_before AS rows_after FROM loaded
UNION ALL
SELECT 'dev', *, 0 FROM loaded
"""

REGION_DELETE = (
    f"SELECT {BOOK_COLUMNS} FROM order_book ANTI JOIN raw_polls USING (region_id)"
)

REGION_REPLACE = f"""
WITH {VALID_ORDERS_CTE},
newest AS (
    SELECT region_id, max(poll_id) AS poll_id
    FROM raw_polls ANTI JOIN unclean USING (poll_id) GROUP BY ALL
)
SELECT {BOOK_COLUMNS}, poll_id FROM clean_orders JOIN newest USING (poll_id, region_id)
UNION ALL
SELECT {BOOK_COLUMNS}, NULL FROM order_book ANTI JOIN newest USING (region_id)
"""

BOOK_MERGE = f"""
WITH older AS (SELECT {BOOK_COLUMNS} FROM order_book),
newer AS (SELECT {BOOK_COLUMNS} FROM ({REGION_REPLACE}))
SELECT region_id, id,
       CASE WHEN gone.buy IS NULL THEN 'insert' WHEN come.buy IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       gone.price AS old_price, come.price AS new_price,
       gone.volume AS old_volume, come.volume AS new_volume
FROM (FROM older EXCEPT FROM newer) gone
FULL JOIN (FROM newer EXCEPT FROM older) come USING (region_id, id)
"""

BULK_APPEND = f"WITH {VALID_ORDERS_CTE} SELECT * FROM clean_orders"

SNAPSHOT_PUBLISH = f"""
WITH {VALID_ORDERS_CTE}
SELECT poll_id, region_id, coalesce(is_clean, false) AS published,
       coalesce(written, 0) AS written_count, if(published, written_count, 0) AS visible_count
FROM (SELECT *, poll_id NOT IN (FROM unclean) AS is_clean FROM raw_polls)
FULL JOIN (SELECT poll_id, region_id, count(*) AS written FROM kept GROUP BY ALL)
USING (poll_id, region_id)
"""

DATABASE_ROUND_TRIP = f"""
SELECT 'order_book' AS table_name, region_id, count(*) AS row_count,
       sum(volume)::BIGINT AS volume_sum, max(price)::DOUBLE AS top_price,
       count(*) FILTER (list_count([station_id, volume_entered, min_volume]) < 3) AS null_rows
FROM order_book GROUP BY region_id
UNION ALL
SELECT 'market_history', region_id, count(*), sum(all_volume)::BIGINT, max(max_buy)::DOUBLE,
       count(*) FILTER (list_count([{STATISTIC_COLUMNS}]) < 13)
FROM market_history GROUP BY region_id
"""
