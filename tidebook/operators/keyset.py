"""Filter a large table by a set of keys that is usually small but has no guaranteed bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidebook.operators.skew import lookup_join

MAX_LISTED_KEYS = 10_000


class KeySet:
    """The distinct values of a non-null integer ``column`` in ``source``, e.g. poll or region ids.

    Up to ``max_inline_keys`` values are inlined as an ``IN`` predicate, which avoids a shuffle and
    allows Parquet row group pruning. Larger sets fall back to a join.
    """

    def __init__(
        self, source: DataFrame, column: str, max_inline_keys: int = MAX_LISTED_KEYS
    ) -> None:
        self.column = column
        self._source = source.select(column).distinct()
        key_literals = [str(key) for (key,) in self._source.take(max_inline_keys + 1)]
        self._listed, self._is_member = key_literals, None
        if len(key_literals) <= max_inline_keys:
            self._is_member = expr(
                f"{column} IN ({', '.join(key_literals)})" if key_literals else "false"
            )

    def __bool__(self) -> bool:
        return bool(self._listed)

    @property
    def keys(self) -> DataFrame:
        """The keys as a DataFrame. If they were inlined, the source is not read again."""
        if self._is_member is None:
            return self._source
        data_type = self._source.schema[self.column].dataType.simpleString()
        values_sql = (
            f"explode(CAST(array({', '.join(self._listed)}) AS array<{data_type}>))"
        )
        return self._source.sparkSession.sql(f"SELECT {values_sql} AS {self.column}")

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set."""
        if self._is_member is None:
            return self._join(df, "left_semi")
        return df.filter(self._is_member)

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the set."""
        if self._is_member is None:
            return self._join(df, "left_anti")
        return df.filter(~self._is_member)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        joined = lookup_join(
            df, self.keys, [self.column], spread_by=df.columns, how=how
        )
        return joined.select(df.columns)
