"""DuckDB SQL fragments shared by the reference queries."""

MARKET_COLUMNS = "type_id, region_id, station_id"
BOOK_COLUMNS = f"""
    {MARKET_COLUMNS}, id, volume_entered, volume, min_volume, buy, price, issued_date, duration"""
STATISTIC_COLUMNS = """
    all_volume, buy_volume, sell_volume, max_buy, min_sell, buy_stddev, sell_stddev,
    all_avg, buy_avg, sell_avg, all_count, buy_count, sell_count"""

TRADABLE_CTE = "tradable AS (SELECT * FROM order_book WHERE price > 0 AND volume > 0)"

FRAMES_CTE = """
frames AS (
    SELECT DISTINCT *,
           floor(datetime / 3600)::BIGINT * 3600 AS hour_start,
           DATE '1970-01-01' + floor(datetime / 86400)::INT AS utc_day
    FROM market_history
)"""

QUOTES_CTE = f"""{FRAMES_CTE},
quotes AS (
    SELECT *, (max_buy + min_sell)::DOUBLE / 2 AS mid, (min_sell - max_buy)::DOUBLE / mid AS spread
    FROM frames WHERE max_buy > 0 AND min_sell > 0
)"""

DEDUPLICATED_CTE = """
kept AS (
    SELECT * FROM raw_orders WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, id ORDER BY region_ord, page_no, item_pos) = 1
)"""

VALID_ORDERS_CTE = f"""{DEDUPLICATED_CTE},
unclean AS (
    SELECT poll_id FROM raw_orders WHERE id IS NULL
    UNION
    SELECT poll_id FROM kept
    WHERE type_id IS NULL OR volume IS NULL OR price IS NULL OR issued IS NULL OR duration IS NULL
),
clean_orders AS (
    SELECT poll_id, {MARKET_COLUMNS}, id::VARCHAR AS id, volume_entered, volume, min_volume,
           coalesce(buy, false) AS buy, price::FLOAT AS price, issued AS issued_date,
           duration::VARCHAR AS duration
    FROM kept ANTI JOIN unclean USING (poll_id)
)"""

SNAPSHOTS_CTE = f"""{DEDUPLICATED_CTE},
markers AS (
    SELECT poll_id, region_id, floor(frame_time + 0.5)::BIGINT AS taken_at,
           row_number() OVER (PARTITION BY region_id ORDER BY poll_id) AS n
    FROM raw_polls
),
snapshots AS (
    SELECT kept.* REPLACE (coalesce(buy, false) AS buy), n
    FROM kept JOIN markers USING (poll_id, region_id)
)"""


def build_side_stats_sql(orders_table: str, key: str) -> str:
    """Build SQL for unrounded statistics per ``key`` and side, using a two-pass variance."""
    return f"""
    SELECT {key}, buy, count(*) AS order_count, sum(volume)::BIGINT AS volume,
           CASE WHEN buy THEN max(price) ELSE min(price) END AS best_price, any_value(mean) AS mean,
           sqrt(sum(volume * (price::DOUBLE - mean) ** 2) / nullif(sum(volume), 0)) AS deviation
    FROM (
        SELECT *, sum(volume * price::DOUBLE) OVER side / nullif(sum(volume) OVER side, 0) AS mean
        FROM {orders_table} WINDOW side AS (PARTITION BY {key}, buy)
    )
    GROUP BY {key}, buy"""


def build_frame_sql(orders_table: str, key: str) -> str:
    """Build SQL that joins both sides into the 13 statistics and ``overflow`` flag per ``key``."""

    def cast_to_decimal(price_col: str) -> str:
        return f"try_cast(try_cast({price_col}::DOUBLE AS DECIMAL(38, 12)) AS DECIMAL(15, 4))"

    return f"""
    WITH sides AS ({build_side_stats_sql(orders_table, key)}),
    totals AS (
        SELECT {key}, sum(volume * price::DOUBLE) / nullif(sum(volume), 0) AS mean
        FROM {orders_table} GROUP BY ALL
    )
    SELECT {key}, b.volume + s.volume AS all_volume,
           b.volume AS buy_volume, s.volume AS sell_volume,
           {cast_to_decimal("b.best_price")} AS max_buy,
           {cast_to_decimal("s.best_price")} AS min_sell,
           {cast_to_decimal("b.deviation")}::DOUBLE AS buy_stddev,
           {cast_to_decimal("s.deviation")}::DOUBLE AS sell_stddev,
           {cast_to_decimal("totals.mean")}::DOUBLE AS all_avg,
           {cast_to_decimal("b.mean")}::DOUBLE AS buy_avg,
           {cast_to_decimal("s.mean")}::DOUBLE AS sell_avg,
           b.order_count + s.order_count AS all_count,
           b.order_count AS buy_count, s.order_count AS sell_count,
           greatest(abs(b.best_price), abs(s.best_price), abs(b.mean), abs(s.mean),
                    b.deviation, s.deviation) >= 1e11 AS overflow
    FROM (FROM sides WHERE buy) b
    JOIN (FROM sides WHERE NOT buy) s USING ({key})
    JOIN totals USING ({key})"""
