"""What a stream must remember for good, kept in tables of which a batch touches only a part.

Unlike a state store, these get map-side combining and skew handling, need no executor memory,
and can be queried.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.operators.relational import sum_by_key
from marketlens.session import broadcast_if_small, materialize
from marketlens.sources.store import (
    Transaction,
    with_month_partition,
    collect_partition_values,
)


class BatchKeys:
    """The keys that a batch concerns, and their rows in tables that are stored by those keys.

    Only the buckets that the keys fall in are read or rewritten. For a batch of ordinary size the
    keys are broadcast, so that looking them up shuffles no stored row.
    """

    def __init__(self, changes: Transaction, keys: DataFrame) -> None:
        self.names = keys.columns
        self._changes = changes
        self._keys = broadcast_if_small(keys.distinct())
        self._buckets = collect_partition_values(changes.by_key(self._keys, self.names))

    def recall(self, table: str, like: DataFrame) -> DataFrame:
        """The stored rows with these keys, or at first none with the columns of `like`."""
        return self._stored(table, like).join(self._keys, self.names, "left_semi")

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make `rows` all that the table holds for these keys."""
        others = self._stored(table, rows).join(self._keys, self.names, "left_anti")
        buckets = self._changes.by_key(rows.unionByName(others), self.names)
        self._changes.replace_partitions(table, buckets, self._buckets)

    def add_up(self, table: str, rows: DataFrame, measure: str) -> DataFrame:
        """Add rows to the one stored total per key and `date_id`, and return these keys' totals."""
        period = [*self.names, "date_id"]
        rows = rows.select(*period, measure)
        history = materialize(
            sum_by_key(rows.unionByName(self.recall(table, rows)), period, [measure])
        )
        self.replace(table, history)
        return history

    def _stored(self, table: str, like: DataFrame) -> DataFrame:
        return self._changes.get(table, like, self._buckets)


def upsert_summary(
    changes: Transaction, table: str, rows: DataFrame, keys: Sequence[str]
) -> None:
    """Replace or add rows by key, in a table that the calendar keeps small enough to rewrite."""
    rows = materialize(rows)
    unchanged = changes.get(table, like=rows).join(
        rows.select(*keys), list(keys), "left_anti"
    )
    changes.replace(table, rows.unionByName(unchanged))


def append_new_rows(
    changes: Transaction, table: str, rows: DataFrame, keys: Sequence[str]
) -> list[int]:
    """Append those of some distinct rows whose key is not stored yet, and return their months.

    A copy has the `date_id` of its original, so only the months of the batch are searched.
    """
    rows = with_month_partition(rows)
    months = collect_partition_values(rows)
    wanted = broadcast_if_small(rows.select(*keys))
    seen = changes.get(table, rows, months).join(wanted, list(keys), "left_semi")
    changes.append(table, rows.join(seen.select(*keys), list(keys), "left_anti"))
    return months
