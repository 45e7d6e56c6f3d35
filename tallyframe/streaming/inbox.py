"""Shared helpers for reading file streams and starting checkpointed queries."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallyframe.filesystem import list_directory, read_text_file, write_note
from tallyframe.sources.tables import LINES_SCHEMA, SCHEMAS

# By default Spark silently ignores files modified more than a week before the newest one.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A streaming source directory and its trigger settings. Files must arrive atomically.

    Without an ``interval``, such as ``"1 minute"``, a query processes available files and stops.
    ``max_batch_bytes`` keeps a long backlog from becoming one huge micro-batch.
    """

    path: str
    interval: str | None = None
    max_batch_bytes: int = 64 << 30

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream incoming text files as ``raw_line`` rows."""
        return self._reader(spark, LINES_SCHEMA).text(self.path)

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream incoming Parquet files using the declared schema of an input table."""
        return self._reader(spark, SCHEMAS[table]).parquet(self.path)

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        store: str,
        **parameters: object,
    ) -> StreamingQuery:
        """Start a query with this inbox's trigger, checkpointing under ``store``.

        ``parameters`` are the settings that the query's state depends on. They are saved on the
        first start, and restarting with different values raises ``ValueError``.
        """
        params_path = f"{store}/parameters.json"
        params_json = json.dumps(parameters, sort_keys=True)
        if "parameters.json" not in list_directory(spark, store):
            write_note(spark, params_path, params_json)
        elif (saved_json := read_text_file(spark, params_path)) != params_json:
            raise ValueError(
                f"the stream in {store} began with {saved_json}, not with {params_json}"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{store}/progress")
            .trigger(**trigger)
            .start()
        )

    def _reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        return spark.readStream.schema(schema).options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.max_batch_bytes,
            maxFileAge=MAX_FILE_AGE,
        )
