"""Tests for physical query plans and data skew handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, spark_partition_id

from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.tables import MIDNIGHT, frame, make_history_row, order
from tidebook.functions.prices import price_band
from tidebook.operators.frames import aggregate_markets
from tidebook.operators.keyset import KeySet
from tidebook.operators.regional import compute_hub_correlation
from tidebook.operators.series import join_quotes_at_issue
from tidebook.operators.skew import (
    lookup_join,
    add_running_sums,
    salted_join,
    hot_key_salted_join,
)
from tidebook.plans import (
    book,
    flow,
    flow_sql,
    frames,
    frames_sql,
    history,
    ingest,
    polls,
    polls_sql,
)
from tidebook.schemas import MARKET_HISTORY, ORDER_BOOK, RAW_ORDERS, RAW_POLLS
from tidebook.scratch import Scratch
from tidebook.sources.folder import read_table

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that executes a query and returns its final physical plan as text."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_market_aggregation_uses_one_pruned_scan_and_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(aggregate_markets(read_table(spark, small_dir, ORDER_BOOK)))

    assert [plan.count(node) for node in ("FileScan", "Exchange", "HashAggregate")] == [
        1,
        1,
        2,
    ]
    assert "Join" not in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(station_id)]" in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 6


@pytest.mark.parametrize(
    "job", [ingest.dedup_first, book.top_markets, flow.best_price_contests]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of, job):
    assert re.search("WindowGroupLimit .* Partial", plan_of(job(spark, small_dir)))


@pytest.mark.parametrize(
    "job", [book.fill_cost, book.crossed_markets, history.smoothed_mid]
)
def test_two_level_sums_scan_input_once(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("FileScan") == 1 and "SinglePartition" not in plan


def test_small_key_set_is_pushed_down_to_scan(spark, small_dir, plan_of):
    poll_keys = KeySet(spark.range(3, 4).toDF("poll_id"), "poll_id")
    assert "EqualTo(poll_id,3)" in plan_of(
        poll_keys.select(read_table(spark, small_dir, RAW_ORDERS))
    )


@pytest.mark.parametrize("size, max_listed", [(0, 5), (3, 3), (3, 2)])
def test_key_set_filters_identically_with_in_list_or_join(spark, size, max_listed):
    keys = KeySet(spark.range(-1, size - 1), "id", max_listed)
    df = spark.range(-1, 5)
    assert values(keys.select(df), "id") == list(range(-1, size - 1))
    assert values(keys.exclude(df), "id") == list(range(size - 1, 5))


@pytest.fixture
def hot_rows(spark):
    return spark.range(20_000).selectExpr("id", "greatest(id, 19900) key")


def test_salted_join_distributes_hot_key_across_partitions(hot_rows, settings):
    settings(NO_BROADCAST_CONF)
    joined_df = salted_join(
        hot_rows, hot_rows.groupBy("key").count(), ["key"], spread_by=["id"]
    )

    partition_sizes = values(
        joined_df.groupBy(spark_partition_id()).agg(count("*").alias("rows")), "rows"
    )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 8_000


@pytest.mark.parametrize(
    "how, rows", [("inner", 19_950), ("left", 20_000), ("left_anti", 50)]
)
def test_hot_key_salted_join_balances_partitions_and_preserves_rows(
    hot_rows, settings, how, rows
):
    settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    lookup_df = hot_rows.filter("key < 19950").select("key").distinct()
    joined_df = hot_key_salted_join(hot_rows, lookup_df, ["key"], ["id"], how)

    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == rows and max(partition_sizes) < 8_000


def test_quote_join_distributes_orders_with_same_market_and_timestamp(spark, settings):
    settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    ids = explode(sequence(lit(1), lit(20_000)).cast("array<string>"))
    orders_df = frame(spark, ORDER_BOOK, [order(0)]).withColumn("id", ids)
    joined_df = join_quotes_at_issue(
        orders_df, frame(spark, MARKET_HISTORY, [make_history_row(MIDNIGHT)])
    )

    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 8_000


def test_hub_join_is_salted_for_item_quoted_in_many_markets(spark, settings, plan_of):
    settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    quotes_df = frame(
        spark, MARKET_HISTORY, [make_history_row(time, 1 + time) for time in range(10)]
    )
    station_ids = explode(sequence(lit(0), lit(3_000)))
    result = compute_hub_correlation(quotes_df.withColumn("station_id", station_ids))

    assert re.search(r"SortMergeJoin \[type_id\S+ datetime\S+ salt", plan_of(result))
    assert values(result, "pair_count", "mean_ratio") == [(10, 1)] * 3_000


def test_page_bodies_are_scanned_once_and_never_shuffled(
    spark, awkward_dir, monkeypatch, capsys
):
    original_save, scan_plans = Scratch.save, []

    def spy_save(scratch, df):
        if any("feed_pages" in path for path in df.inputFiles()):
            df.explain()
            scan_plans.append(capsys.readouterr().out)
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", spy_save)
    polls.poll_outcomes(spark, awkward_dir)
    assert len(scan_plans) == 1 and not re.search(
        "hashpartitioning|Sort|Join", scan_plans[0]
    )


def test_book_at_poll_pushes_down_poll_id_upper_bound(spark, small_dir, plan_of):
    poll_id = sorted(set(values(read_table(spark, small_dir, RAW_POLLS), "poll_id")))[9]
    plan = plan_of(flow.book_at_poll(spark, small_dir, poll_id))
    assert f"LessThanOrEqual(poll_id,{poll_id})" in plan


def test_aqe_splits_partitions_still_skewed_after_salting(hot_rows, settings, plan_of):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = salted_join(
        hot_rows, hot_rows.groupBy("key").count(), ["key"], ["id"], salts=2
    )
    assert "skew=true" in plan_of(joined_df.groupBy("key").sum())


@pytest.mark.parametrize(
    "limit, strategy", [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_up_to_row_limit(
    hot_rows, plan_of, monkeypatch, limit, strategy
):
    monkeypatch.setattr("tidebook.operators.skew.MAX_BROADCAST_ROWS", limit)
    joined_df = lookup_join(
        hot_rows, hot_rows.groupBy("key").count(), ["key"], spread_by=["id"]
    )

    assert re.findall(r"\w+Join", plan_of(joined_df)) == [strategy]
    assert joined_df.columns == ["key", "id", "count"] and joined_df.count() == 20_000


def test_running_sums_match_single_window_result(spark):
    columns = ["if(id < 2500, 0, id % 7) key", "id price", "id % 5 units"]
    df = spark.range(1, 3_000).selectExpr(*columns)
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "cum_units": F.sum("units").over(window.orderBy("price")),
            "total_units": F.sum("units").over(window),
        }
    )
    result = add_running_sums(
        df, ["key"], col("price"), price_band(col("price")), ["units"]
    )
    assert values(result, *expected.columns) == values(expected, *expected.columns)


@pytest.mark.parametrize(
    "job, statement",
    [
        (polls.refresh_order_book, polls_sql.REFRESH_ORDER_BOOK),
        (frames.history_append, frames_sql.HISTORY_APPEND),
        (flow.order_changes, flow_sql.ORDER_CHANGES),
    ],
    ids=["refresh_order_book", "history_append", "order_changes"],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, settings, monkeypatch, job, statement
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tidebook.operators.skew.MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        collect_records(job(spark, awkward_dir)), run_sql(awkward_dir, statement)
    )
