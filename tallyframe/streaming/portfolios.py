"""Portfolio offers computed from a stream of investment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.risk import compute_offers
from tallyframe.sources.stored import StoredTable
from tallyframe.sources.tables import SCHEMAS
from tallyframe.streaming.inbox import Inbox


def offers_table(store: str) -> StoredTable:
    """Return the table maintained by :func:`start_offers`."""
    schema = "request_id bigint, offer_no int, shares string, risk double"
    return StoredTable(f"{store}/offers", schema, ["request_id", "offer_no"])


def start_offers(
    spark: SparkSession, inbox: Inbox, store: str, risk_cells: str, n_offers: int = 3
) -> StreamingQuery:
    """Store the lowest-risk allocations once for each valid request.

    ``risk_cells`` is the path of the advisers' covariance matrices. Each batch reads only its own
    range of request IDs, which skips most of that table when IDs increase over time.
    """

    def upsert_offers(requests_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = requests_df.agg(
            F.min("request_id"), F.max("request_id")
        ).first()
        cells_df = requests_df.sparkSession.read.schema(SCHEMAS["risk_cells"]).parquet(
            risk_cells
        )
        batch_cells_df = cells_df.filter(F.col("request_id").between(min_id, max_id))
        offers_table(store).upsert(
            compute_offers(requests_df, batch_cells_df, n_offers), batch_id
        )

    writer = inbox.rows(spark, "invest_requests").writeStream.foreachBatch(
        upsert_offers
    )
    return inbox.start(spark, writer, store)
