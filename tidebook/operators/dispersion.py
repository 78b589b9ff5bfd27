"""Volume-weighted standard deviations that are numerically stable under highly skewed volumes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, sqrt, struct, when

from tidebook.functions.numbers import any_of
from tidebook.functions.prices import centred_variance, weighted_mean, weighted_stddev
from tidebook.operators.skew import lookup_join
from tidebook.scratch import Scratch
from tidebook.session import SPLIT_BYTES, small_splits

# The single-pass variance error is roughly this factor * largest absolute price * price range.
ROUNDING_EPSILON = 1e-16
# Allowed standard deviation error: well below the four stored decimal places, or the last few bits.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-15


@dataclass(frozen=True)
class WeightedStddevAggregator:
    """Compute a weighted standard deviation of ``price`` per group for each entry in ``volumes``.

    The first pass runs alongside any other aggregates. Only groups that may have lost precision
    get a second pass, centred on the mean from the first.
    """

    keys: Sequence[str]
    volumes: Mapping[str, Column]

    def first_pass(self) -> list[Column]:
        """Return aggregates for each standard deviation and, if it may be imprecise, its mean."""
        price = col("price").cast("double")
        aggregates = []
        for name, volume in self.volumes.items():
            active_price = when(volume != 0, price)
            stddev = weighted_stddev(price, volume)
            variance_error = (
                ROUNDING_EPSILON
                * greatest(F.max(active_price), -F.min(active_price))
                * (F.max(active_price) - F.min(active_price))
            )
            is_imprecise = variance_error > stddev * (
                ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * stddev
            )
            centre = when(is_imprecise, weighted_mean(price, volume))
            aggregates += [stddev.alias(name), centre.alias(f"{name}_centre")]
        return aggregates

    def settle(
        self, groups: DataFrame, orders: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Materialize ``groups`` and recompute any imprecise :meth:`first_pass` results in it."""
        # Each task holds aggregation buffers for every group in its split, and these need more
        # memory than the input orders.
        with small_splits(groups.sparkSession, SPLIT_BYTES):
            groups = scratch.save(groups)
        centre_cols = {name: f"{name}_centre" for name in self.volumes}
        output_cols = groups.drop(*centre_cols.values()).columns
        is_imprecise = any_of(
            col(centre).isNotNull() for centre in centre_cols.values()
        )
        if groups.filter(is_imprecise).isEmpty():
            return groups.select(output_cols)
        # A struct join key is null-safe, so groups with a null station still match.
        group_key = struct(*self.keys).alias("group")
        weights = (
            volume.alias(f"{name}_weight") for name, volume in self.volumes.items()
        )
        weighted_orders = orders.select(group_key, "id", "price", *weights)
        imprecise_groups = groups.filter(is_imprecise).select(
            group_key, struct("*").alias("first")
        )

        def recompute_stddev(name: str) -> Column:
            centre = col("first")[centre_cols[name]]
            weight = col(f"{name}_weight")
            return sqrt(centred_variance(col("price"), weight, centre)).alias(name)

        def get_final_value(name: str) -> Column:
            first_pass_value = col("first")[name]
            return (
                coalesce(name, first_pass_value)
                if name in centre_cols
                else first_pass_value
            )

        second_pass = lookup_join(
            weighted_orders, imprecise_groups, ["group"], spread_by=["id"]
        ).groupBy("first")
        recomputed = scratch.save(second_pass.agg(*map(recompute_stddev, centre_cols)))
        return (
            groups.filter(~is_imprecise)
            .select(output_cols)
            .union(recomputed.select(*map(get_final_value, output_cols)))
        )
