"""Check that approximate results stay within their stated error bounds."""

import pytest
from pyspark.sql.functions import col, when

from tests.support.compare import collect_records, run_sql
from tidebook.operators import sketches
from tidebook.plans import estimates


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_orders(spark, data_dir):
    exact_sql = """
    SELECT type_id, count(*) AS n, count(DISTINCT id) AS ids, count(DISTINCT station_id) AS stations
    FROM raw_orders WHERE type_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    rows = collect_records(
        estimates.approx_distinct_orders(spark, data_dir).orderBy("type_id")
    )
    for actual, expected in zip(rows, run_sql(data_dir, exact_sql), strict=True):
        assert (actual["type_id"], actual["row_count"]) == (
            expected["type_id"],
            expected["n"],
        )
        assert actual["order_estimate"] == pytest.approx(expected["ids"], rel=0.03)
        assert actual["station_estimate"] == pytest.approx(
            expected["stations"], rel=0.03
        )


def test_distinct_orders_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "1 type_id", "id div 2 id", "bigint(null) station_id"
    )
    (row,) = sketches.estimate_distinct_orders(df).collect()
    assert (
        row.order_estimate == pytest.approx(300_000, rel=0.03)
        and row.station_estimate == 0
    )


def test_price_quantiles(spark, data_dir):
    exact_sql = """
    SELECT type_id, coalesce(buy, false) AS side, list(price) AS prices
    FROM raw_orders WHERE type_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    rows = collect_records(
        estimates.approx_price_quantiles(spark, data_dir).orderBy("type_id", "buy")
    )
    for actual, expected in zip(rows, run_sql(data_dir, exact_sql), strict=True):
        prices, count = expected["prices"], actual["row_count"]
        assert count == len(prices)
        for name, quantile in [("p05", 0.05), ("p50", 0.5), ("p95", 0.95)]:
            assert actual[name] in prices
            assert (
                sum(price < actual[name] for price in prices)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(price <= actual[name] for price in prices)
                >= (quantile - 0.002) * count - 1
            )


def test_frequent_types(spark, data_dir):
    exact_sql = "SELECT type_id, count(*) AS n FROM raw_orders WHERE type_id IS NOT NULL GROUP BY ALL"
    counts = {row["type_id"]: row["n"] for row in run_sql(data_dir, exact_sql)}
    total = sum(counts.values())
    rows = estimates.approx_frequent_types(spark, data_dir).collect()

    assert {type_id for type_id in counts if counts[type_id] >= total / 100} <= {
        row[0] for row in rows
    }
    for type_id, estimate, reported_total in rows:
        assert reported_total == total and counts[type_id] >= total / 200
        assert abs(estimate - counts[type_id]) <= total / 200


def test_frequent_types_beyond_sketch_capacity(spark):
    row_id = col("id")
    type_id = (
        when(row_id < 4_000, -1)
        .when(row_id % 250 == 0, -2)
        .otherwise(row_id)
        .cast("int")
    )
    rows = sketches.find_frequent_types(
        spark.range(400_000).select(type_id.alias("type_id"))
    ).collect()
    assert [row.type_id for row in rows] == [-1]
    assert rows[0].row_estimate == pytest.approx(4_000, abs=200)


def test_active_markets(spark, data_dir):
    periods_sql = """
    SELECT region_id, unnest(['hour', 'day', 'all']) AS grain, type_id, station_id,
           unnest([datetime // 3600 * 3600, datetime // 86400 * 86400, 0]) AS period_start
    FROM market_history"""
    key_cols = ["region_id", "grain", "period_start"]
    exact_sql = f"""
    SELECT {", ".join(key_cols)}, count(DISTINCT (type_id, station_id)) AS markets
    FROM ({periods_sql}) GROUP BY ALL ORDER BY ALL"""
    rows = collect_records(
        estimates.approx_active_markets(spark, data_dir).orderBy(key_cols)
    )
    for actual, expected in zip(rows, run_sql(data_dir, exact_sql), strict=True):
        assert [actual[name] for name in key_cols] == [
            expected[name] for name in key_cols
        ]
        assert actual["market_estimate"] == pytest.approx(expected["markets"], rel=0.03)
