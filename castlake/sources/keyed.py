"""Merge-on-read warehouse tables whose upsert cost scales with the size of the update."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.operators.grouping import latest_per_key
from castlake.sources.warehouse import Metadata, Warehouse

_WRITE_NO = "write_no"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key. The ``keys`` columns must be non-null.

    Upserts append only the changed rows, and reads return the latest row for each key.
    Accumulated update batches are compacted before the next one is written.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def read(self) -> DataFrame:
        """Return the current rows. The large base batch is only anti-joined, not deduplicated."""
        base_batch, *update_batches = self.warehouse.version(self.name).batches
        df = self.warehouse.read(self.name, [base_batch])
        if update_batches:
            updates_df = self.warehouse.read(self.name, update_batches)
            unchanged_df = df.join(updates_df, list(self.keys), "left_anti")
            df = unchanged_df.select(df.columns).unionByName(self._newest(updates_df))
        return df.drop(_WRITE_NO)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has some or all key columns."""
        stored_df = self.warehouse.read(self.name)
        return self._newest(stored_df.join(keys_df, keys_df.columns, "left_semi")).drop(
            _WRITE_NO
        )

    def upsert(
        self, df: DataFrame, batch: str | None = None, notes: Metadata | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Replaying a batch is a no-op."""
        if self.warehouse.has_batch(self.name, batch):
            return
        self.warehouse.merge_small_batches(self.name, self._newest)
        write_no = self.warehouse.version(self.name).number if self.exists() else 0
        self.warehouse.append(
            self.name, df.withColumn(_WRITE_NO, F.lit(write_no)), batch, notes
        )

    def keep_only(self, cond: Column) -> None:
        """Overwrite the table with the current rows that satisfy ``cond``."""
        self.warehouse.replace(
            self.name, self.read().filter(cond).withColumn(_WRITE_NO, F.lit(0))
        )

    def accumulate(
        self,
        increments_df: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        batch: str,
    ) -> None:
        """Merge partial aggregates into the stored ones using each column's aggregate function."""
        df = increments_df
        if self.exists():
            df = df.unionByName(self.lookup(increments_df.select(*self.keys)))
        agg_exprs = [
            agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
        ]
        self.upsert(df.groupBy(*self.keys).agg(*agg_exprs), batch)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [_WRITE_NO])
