"""A keyed Parquet table that batch jobs and streams update through incremental revisions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.filesystem import list_directory
from tallyframe.operators.grouping import get_latest_records
from tallyframe.sources.revisions import RevisionLog


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table with one row per key, stored as revisions of changed rows.

    For each key, the row with the highest ``newest_by`` is kept. An upsert's cost scales with its
    own size rather than the table's, and replaying a revision is idempotent. To keep reads fast,
    every ``merge_every``-th revision compacts the preceding ones, every ``merge_every``-th
    compaction merges the compacted revisions, and so on.

    ``section`` is an optional SQL expression that derives an integer partition value from a row's
    key. Each partition of a revision has its own directory and can be read independently.
    """

    path: str
    schema: str
    keys: Sequence[str]
    newest_by: str = "revision"
    merge_every: int = 16
    section: str | None = None

    def revisions(self, spark: SparkSession) -> RevisionLog:
        """Return the table's revision log."""
        return RevisionLog(spark, self.path)

    def read(
        self, spark: SparkSession, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to the given ``section`` partitions."""
        revision_dirs = self.revisions(spark).live().values()
        df = self._rows(spark, revision_dirs, partitions)
        return (self._standing(df) if len(revision_dirs) > 1 else df).drop("revision")

    def upsert(self, df: DataFrame, revision: int, **side_outputs: DataFrame) -> None:
        """Insert new keys and replace existing ones. Keys must be unique within ``df``.

        Any ``side_outputs`` are written under their names in the revision's directory, so they are
        committed atomically with the rows.
        """
        spark = df.sparkSession
        revision_log = self.revisions(spark)
        compact_from = self._first_taken_in(revision)
        live_revisions = revision_log.live()
        if revision < max(live_revisions, default=0):
            raise ValueError(f"{self.path} is already past revision {revision}")
        if revision in live_revisions:
            # A replayed micro-batch must still be evaluated for the stream to rebuild its state.
            df.write.format("noop").mode("append").save()
            return
        df = df.withColumn("revision", F.lit(revision).cast("bigint"))
        if compact_from < revision:
            dirs_to_compact = [
                path
                for number, path in live_revisions.items()
                if number >= compact_from
            ]
            df = self._standing(self._rows(spark, dirs_to_compact).unionByName(df))
        with revision_log.writing(revision, compact_from) as path:
            self._write(df, f"{path}/rows")
            for name, side_df in side_outputs.items():
                side_df.write.parquet(f"{path}/{name}")

    def _first_taken_in(self, revision: int) -> int:
        span = 1
        while self.merge_every > 1 and (revision + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return revision + 1 - span

    def _write(self, df: DataFrame, path: str) -> None:
        if self.section is None:
            df.write.parquet(path)
        else:
            rebalanced_df = df.withColumn("section", F.expr(self.section)).hint(
                "rebalance", "section"
            )
            rebalanced_df.write.partitionBy("section").parquet(path)

    def _rows(
        self,
        spark: SparkSession,
        revision_dirs: Collection[str],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        paths = [f"{revision_dir}/rows" for revision_dir in revision_dirs]
        if partitions is not None:
            partition_dirs = {f"section={partition}" for partition in partitions}
            paths = [
                f"{path}/{x}"
                for path in paths
                for x in list_directory(spark, path)
                if x in partition_dirs
            ]
        reader = spark.read.schema(f"{self.schema}, revision bigint")
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _standing(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.keys, self.newest_by)


class StoredTotals(StoredTable):
    """A stored table whose upserts add to an existing key's values instead of replacing them."""

    def _standing(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self.keys, "revision")
        ]
        sums = [F.sum(name).alias(name) for name in value_cols]
        return df.groupBy(*self.keys).agg(*sums, F.max("revision").alias("revision"))


class AppendOnlyTable(StoredTable):
    """A stored table that only receives new keys, so reads need no deduplication."""

    def _standing(self, df: DataFrame) -> DataFrame:
        return df
