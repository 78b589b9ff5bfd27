"""Tests for ML models (holdout performance, data leakage) and all estimator code paths."""

import math
import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, desc, log, sqrt

from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.tables import (
    MIDNIGHT,
    frame,
    make_history_row,
    marker,
    order,
    make_raw_order,
    write_tables,
)
from tidebook.functions.clock import HOUR
from tidebook.models.anomalies import score_order_anomalies
from tidebook.models.fair_price import compute_clipped_fair_price
from tidebook.models.fills import build_fill_examples
from tidebook.models.forecast import build_hourly_features, forecast_mid_prices
from tidebook.models.segments import FEATURES, cluster_markets
from tidebook.models.station_levels import fit_station_price_levels
from tidebook.plans import estimates, estimates_sql
from tidebook.schemas import MARKET_HISTORY, ORDER_BOOK, RAW_ORDERS, RAW_POLLS
from tidebook.scratch import Scratch
from tidebook.sources.folder import read_raw_polls, read_table


def test_clipping_large_groups_by_aggregation_matches_sql(spark, awkward_dir):
    book_df = read_table(spark, awkward_dir, ORDER_BOOK)
    result = compute_clipped_fair_price(book_df, Scratch(spark), max_levels=2)
    assert_same_rows(
        collect_records(result), run_sql(awkward_dir, estimates_sql.CLIPPED_FAIR_PRICE)
    )


def test_clipping_iterates_until_convergence(spark, tmp_path):
    orders = [
        order(0, price=1.0, volume=1_000),
        *(order(n, price=10.0**n) for n in range(1, 31)),
    ]
    data_dir = write_tables(tmp_path, order_book=orders)
    expected = run_sql(data_dir, estimates_sql.CLIPPED_FAIR_PRICE)

    assert expected[0]["round_count"] == 16
    assert_same_rows(
        collect_records(estimates.clipped_fair_price(spark, data_dir)), expected
    )


def test_station_levels_match_sql_without_broadcast(spark, awkward_dir):
    book_df = read_table(spark, awkward_dir, ORDER_BOOK)
    result = fit_station_price_levels(book_df, Scratch(spark), max_broadcast=0)
    assert_same_rows(
        collect_records(result),
        run_sql(awkward_dir, estimates_sql.STATION_PRICE_LEVELS),
    )


def test_forecast_beats_naive_baseline_on_holdout_day(spark, medium_dir):
    result = estimates.mid_price_forecast(spark, medium_dir)
    assert_same_rows(
        collect_records(result.drop("predicted_mid")),
        run_sql(medium_dir, estimates_sql.FORECAST_EXAMPLES),
    )

    def log_rmse(prediction_col):
        return sqrt(avg(log(col(prediction_col) / col("actual_mid")) ** 2))

    assert (
        result.agg(log_rmse("predicted_mid") / log_rmse("previous_mid")).first()[0]
        < 0.95
    )


def test_forecast_features_do_not_leak_future_quotes(spark, awkward_dir):
    history_df = read_table(spark, awkward_dir, MARKET_HISTORY)
    full_features, truncated_features = (
        collect_records(
            build_hourly_features(df)
            .where(f"hour_start = {MIDNIGHT + HOUR}")
            .drop("actual_mid")
        )
        for df in (history_df, history_df.where(col("datetime") < MIDNIGHT + HOUR))
    )
    assert full_features
    assert_same_rows(truncated_features, full_features)


def test_fill_model_holdout_auc_exceeds_threshold(spark, medium_dir):
    scored_pdf = estimates.order_fill_model(spark, medium_dir).toPandas()
    num_filled = scored_pdf.filled.sum()
    num_unfilled = (~scored_pdf.filled).sum()
    rank_sum = scored_pdf.score.rank()[scored_pdf.filled].sum()

    assert scored_pdf.score.between(0, 1).all()
    assert (rank_sum - num_filled * (num_filled + 1) / 2) / (
        num_filled * num_unfilled
    ) > 0.75


def test_fill_labels_match_sql_on_edge_cases(spark, awkward_dir):
    result = estimates.order_fill_model(spark, awkward_dir)
    assert all(0 <= score <= 1 for score in values(result, "score"))
    expected = run_sql(awkward_dir, estimates_sql.FILL_EXAMPLES)
    assert_same_rows(collect_records(result.drop("score")), expected)


def test_fill_features_do_not_leak_future_polls(spark, awkward_dir):
    markers_df, orders_df = read_raw_polls(spark, awkward_dir)
    full_features, truncated_features = (
        collect_records(
            build_fill_examples(markers_df, df, Scratch(spark))
            .where("poll_id = 63")
            .drop("filled")
        )
        for df in (orders_df, orders_df.where("poll_id <= 63"))
    )
    assert full_features
    assert_same_rows(truncated_features, full_features)


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    result = estimates.market_segments(spark, medium_dir)
    expected = run_sql(medium_dir, estimates_sql.MARKET_FEATURES)
    assert_same_rows(collect_records(result.drop("segment")), expected)

    markets_pdf = result.toPandas()
    scaled = (markets_pdf[FEATURES] - markets_pdf[FEATURES].mean()) / markets_pdf[
        FEATURES
    ].std(ddof=0)
    residual = scaled - scaled.groupby(markets_pdf.segment).transform("mean")
    assert set(markets_pdf.segment) == set(range(5))
    assert np.square(residual.values).sum() < 0.55 * np.square(scaled.values).sum()


def test_identical_markets_share_segment_on_small_input(spark):
    rows = [
        make_history_row(300 * n, type_id=type_id)
        for n in range(10)
        for type_id in range(3)
    ]
    result = cluster_markets(frame(spark, MARKET_HISTORY, rows), Scratch(spark))
    assert values(result, "segment") == [0, 0, 0]


def test_injected_bot_bait_and_manipulation_orders_score_highest(spark):
    rng = random.Random(5)
    polls = range(1, 13)
    bot_id = 1
    bait_id = 2
    manipulation_id = 3
    rows = []
    for id in range(1, 400):
        price = rng.uniform(95, 105)
        volume = rng.randint(50, 100)
        for poll in polls:
            price *= 1.001 if id == bot_id or rng.random() < 0.03 else 1
            order_fields = dict(
                price=price * (40 if id == bait_id else 1), volume=volume
            )
            if id == manipulation_id:
                order_fields["volume"] *= 50
            if id != manipulation_id or poll % 2:
                rows.append(make_raw_order(poll, id, id, **order_fields))
    rows += [
        make_raw_order(1, None, 900),
        make_raw_order(1, 901, 901, price=None),
        rows[0],
    ]
    markers_df = frame(spark, RAW_POLLS, [marker(poll, 1) for poll in polls])

    result = score_order_anomalies(
        markers_df, frame(spark, RAW_ORDERS, rows), Scratch(spark)
    )

    ranked = result.orderBy(desc("score")).collect()
    top_anomalies = {row.id: row.suspicion for row in ranked[:3]}
    assert top_anomalies == {
        bot_id: "bot",
        bait_id: "bait",
        manipulation_id: "manipulation",
    }
    assert len(ranked) == 399 and all(math.isfinite(row.score) for row in ranked)
    assert sum(row.suspicion is not None for row in ranked) < 15


def test_anomaly_auc_against_moderator_labels_exceeds_threshold(spark, data_root):
    # Use sf0.1: the smaller datasets have only about a dozen reviewed manipulations.
    data_dir = str(data_root / "sf0.1")
    reviews_df = spark.read.parquet(f"{data_dir}/order_reviews.parquet")
    labeled_df = estimates.order_anomaly_scores(spark, data_dir).join(reviews_df, "id")
    scores_by_verdict = dict(
        labeled_df.groupBy("verdict").agg(collect_list("score")).collect()
    )
    for verdict in ("bot", "bait", "manipulation"):
        pairwise_signs = np.sign(
            np.subtract.outer(scores_by_verdict[verdict], scores_by_verdict["fine"])
        )
        assert (pairwise_signs.mean() + 1) / 2 > 0.75


def test_logs_when_fewer_distinct_markets_than_segments(spark, caplog):
    quotes = [
        make_history_row(t, 5 + n % 2, station_id=n)
        for n in range(6)
        for t in range(10)
    ]
    result = cluster_markets(
        frame(spark, MARKET_HISTORY, quotes), Scratch(spark), max_starts=1
    )
    assert (
        len(set(values(result, "segment"))) == 2
        and "only 2 of 5 segments" in caplog.text
    )


def test_forecasts_are_clamped_to_max_log_change(spark, small_dir):
    history_df = read_table(spark, small_dir, MARKET_HISTORY)
    result = forecast_mid_prices(history_df, Scratch(spark), max_log_change=1e-4)
    (max_change,) = result.agg(
        F.max(F.abs(log(result.predicted_mid / result.previous_mid)))
    ).first()
    assert math.isclose(max_change, 1e-4, rel_tol=1e-6)
