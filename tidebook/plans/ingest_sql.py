"""DuckDB SQL equivalents of the deduplication and audit jobs."""

from tidebook.plans.common_sql import DEDUPLICATED_CTE

DEDUP_FIRST = f"""
WITH {DEDUPLICATED_CTE}
SELECT poll_id, id, * EXCLUDE (poll_id, id, landed_at) FROM kept
"""

REGION_COUNTS = """
SELECT poll_id, region_id, count(page_no) AS fetched_count, count(DISTINCT page_no) AS page_count,
       count(*) FILTER (floor(epoch(landed_at)) > floor(frame_time)) AS late_count,
       fetched_count - lag(fetched_count) OVER (PARTITION BY region_id ORDER BY poll_id)
           AS count_change
FROM raw_polls LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (poll_id, region_id)
GROUP BY poll_id, region_id
"""

INGEST_AUDIT = """
WITH different AS (SELECT *, count(*) AS times FROM raw_orders GROUP BY ALL),
polls AS (
    SELECT poll_id, count(region_id) AS region_count
    FROM (SELECT DISTINCT poll_id FROM raw_orders) FULL JOIN raw_polls USING (poll_id) GROUP BY ALL
)
SELECT poll_id, region_count, coalesce(sum(times), 0)::BIGINT AS landed_count,
       landed_count - count(times) AS copy_count, count(times) - count(id) AS null_id_count,
       count(DISTINCT id) AS order_count, count(id) - order_count AS duplicate_count
FROM polls LEFT JOIN different USING (poll_id) GROUP BY poll_id, region_count
"""

DUPLICATE_DISAGREEMENTS = f"""
WITH {DEDUPLICATED_CTE}, dropped AS (FROM raw_orders EXCEPT FROM kept)
SELECT poll_id, id, kept.region_id, count(*) AS dropped_count,
       count(*) FILTER (dropped.region_id <> kept.region_id) AS other_region_count,
       count(*) FILTER (dropped.price IS DISTINCT FROM kept.price) AS other_price_count,
       count(*) FILTER (dropped.volume IS DISTINCT FROM kept.volume) AS other_volume_count
FROM kept JOIN dropped USING (poll_id, id) GROUP BY ALL
HAVING other_region_count + other_price_count + other_volume_count > 0
"""

KEY_CONFLICTS = f"""
WITH {DEDUPLICATED_CTE}
SELECT poll_id, book.id, listed.region_id AS new_region_id, book.region_id AS stored_region_id
FROM (FROM kept SEMI JOIN raw_polls USING (poll_id, region_id)) listed
JOIN order_book book ON book.id = listed.id::VARCHAR
ANTI JOIN raw_polls p ON p.poll_id = listed.poll_id AND p.region_id = book.region_id
"""
