"""A keyed, merge-on-read table that supports upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct, when
from pyspark.sql.types import StructType

from cartilha.operators.dedup import last_per_key
from cartilha.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    apply_bloom_filter,
)
from cartilha.operators.key_ranges import (
    key_ranges_predicate,
    sort_by_key,
    key_bounds_predicate,
)
from cartilha.scratch import materialize, new_scratch_path
from cartilha.sinks.versioned import VersionedTable
from cartilha.storage import Location

MAX_FOLDERS = 16


class UpsertTable:
    """A table with one row per non-null key: the row with the highest ``precedence``, regardless of merge order.

    A merge writes only its own rows, sorted by key, and existing rows are looked up by key range, so its cost
    scales with the batch size rather than the table size. The first key column must be an integer.
    Reads deduplicate keys that occur in several batches, and folders of similar size are compacted
    periodically. Merging the same rows again changes no values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str],
    ):
        self.versions = VersionedTable(spark, path)
        self.keys = list(keys)
        self.precedence = list(precedence)

    def merge(self, df: DataFrame, **progress: int) -> None:
        """Upsert a batch that has at most one row per key."""
        self.merge_staged(
            self.versions.stage(sort_by_key(df, self.keys)), df.schema, **progress
        )

    def merge_staged(self, folder: str, schema: StructType, **progress: int) -> None:
        """Upsert a batch that is already staged in the table."""
        existing_folders = self.versions.folders
        if len(existing_folders) >= MAX_FOLDERS:
            existing_folders = self._fold(existing_folders)
        self.versions.commit([*existing_folders, folder], schema, **progress)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._settle(self.versions.folders)

    def read_with_action(self) -> DataFrame:
        """Return the current rows with the last merge's ``merge_action``: ``inserted``, ``updated`` or ``kept``."""
        existing = col("stored")
        incoming = col("merged")
        action = (
            when(existing.isNull(), "inserted")
            .when(incoming.isNull(), "kept")
            .otherwise("updated")
        )
        return (
            self._packed(self._settle(self.versions.folders[:-1]), "stored")
            .join(self._packed(self.last_batch(), "merged"), self.keys, "full")
            .select(
                *self.keys,
                greatest(existing, incoming).alias("row"),
                action.alias("merge_action"),
            )
            .select(*self.keys, "row.*", "merge_action")
        )

    def last_batch(self) -> DataFrame:
        """Return the input rows of the last merge."""
        return self.versions.read(self.versions.folders[-1:])

    def rows_around(
        self, batch: DataFrame, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a superset of the rows sharing a key with ``batch``, superseded ones included, pruned by key range."""
        return self.versions.read(folders).filter(
            key_ranges_predicate(batch, self.keys)
        )

    def last_losers(self) -> DataFrame:
        """Return the superseded row, either existing or incoming, for each key that the last merge matched.

        The current table equals the previous table plus ``last_batch``, minus these rows.
        """
        batch = self.last_batch()
        previous_folders = self.versions.folders[:-1]
        if fits_broadcast(batch):
            existing_df = self.rows_around(batch, previous_folders)
        else:
            # Scattered keys would shuffle the whole table, so first filter out rows that cannot match on each side.
            existing_df = self.versions.read(previous_folders).filter(
                key_bounds_predicate(batch, self.keys)
            )
            batch = batch.filter(key_bounds_predicate(existing_df, self.keys))
            existing_df = apply_bloom_filter(existing_df, batch, self.keys)
        return (
            self._packed(existing_df, "stored")
            .join(self._packed(broadcast_if_small(batch), "merged"), self.keys)
            .groupBy(*self.keys)
            .agg(F.max(least("stored", "merged")).alias("row"))
            .select(*self.keys, "row.*")
        )

    def staged_losers(
        self, staged: Mapping[int, str], schema: StructType, batch_id_col: Column
    ) -> Iterator[DataFrame]:
        """Yield the ``last_losers`` result, in order, for each batch that ``stage_each`` staged by ``batch_id_col``.

        Only duplicate keys can have superseded rows. Their rows are selected once and the merges are replayed on a
        scratch table containing just those rows, which avoids rescanning this table for every batch.
        Fetch the first item before merging any of the batches, and consume each item before fetching the next.
        """
        spark = self.versions.spark
        scratch_table = UpsertTable(
            spark, new_scratch_path(spark, "contested"), self.keys, self.precedence
        )
        incoming_df = spark.read.schema(schema).parquet(
            *map(self.versions.folder_path, staged.values())
        )
        keys = incoming_df.select(*self.keys)
        if self.versions.exists():
            existing_df = self.rows_around(incoming_df)
            existing_df = apply_bloom_filter(
                existing_df,
                incoming_df.filter(key_bounds_predicate(existing_df, self.keys)),
                self.keys,
            )
            scratch_table.merge_staged(
                scratch_table.versions.stage(
                    last_per_key(existing_df, self.keys, self.precedence)
                ),
                schema,
            )
            keys = keys.union(scratch_table.read().select(*self.keys))
        conflicting_df = apply_bloom_filter(
            incoming_df, materialize(_find_duplicate_keys(keys), "repeats"), self.keys
        )
        folders = scratch_table.versions.stage_each(conflicting_df, batch_id_col)
        for batch_id in staged:
            if batch_id in folders:
                scratch_table.merge_staged(folders[batch_id], schema)
            may_conflict = (
                batch_id in folders and len(scratch_table.versions.folders) > 1
            )
            yield scratch_table.last_losers() if may_conflict else incoming_df.limit(0)

    def _packed(self, df: DataFrame, name: str) -> DataFrame:
        """Select the keys and pack the remaining columns into a struct that sorts by precedence."""
        value_columns = [
            column
            for column in df.columns
            if column not in (*self.keys, *self.precedence)
        ]
        return df.select(
            *self.keys, struct(*self.precedence, *value_columns).alias(name)
        )

    def _settle(self, folders: Sequence[str]) -> DataFrame:
        """Deduplicate by key. Rows in the base (oldest, largest) folder are compared only if their key recurs."""
        base_df = self.versions.read(folders[:1])
        if len(folders) <= 1:
            return base_df
        updates_df = self.versions.read(folders[1:])
        update_keys = broadcast_if_small(updates_df.select(*self.keys))
        candidates_df = updates_df.unionByName(
            base_df.join(update_keys, self.keys, "left_semi")
        )
        unchanged_df = base_df.join(update_keys, self.keys, "left_anti")
        return last_per_key(candidates_df, self.keys, self.precedence).unionByName(
            unchanged_df
        )

    def _fold(self, folders: list[str]) -> list[str]:
        """Compact the newer folders into one, skipping old folders that are larger than all later ones combined."""
        sizes = [
            Location(self.versions.spark, self.versions.folder_path(folder)).size()
            for folder in folders
        ]
        start = 0
        while start < len(folders) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return [
            *folders[:start],
            self.versions.stage(sort_by_key(self._settle(folders[start:]), self.keys)),
        ]


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return every occurrence of each duplicate key. A key occurs at most once per batch, so there are no hot keys."""
    # Fix the partition count: keys compress so well that AQE would otherwise coalesce far too many into one task.
    repartitioned_df = keys.repartition(
        int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys.columns
    )
    key_count = count("*").over(Window.partitionBy(*keys.columns))
    return (
        repartitioned_df.withColumn("_copies", key_count)
        .filter(col("_copies") > 1)
        .drop("_copies")
    )
