"""Exact blockwise search for the most and least correlated peers of each time series.

Series pairs are never all materialised as rows. Blocks are compared by matrix multiplication, and
each task emits only the top few peers per series.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.operators.grouping import collect_sorted_list
from tallyframe.operators.ranking import top_k_rows
from tallyframe.runtime import (
    checkpoint_and_count,
    get_parallelism,
    repartition_for_fanout,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_PER_BLOCK = 1500
# A pair is skipped if either series' standard deviation over the overlapping days is below this.
MIN_DEVIATION = 1e-6
DECIMALS = 6
# Sign applied to the correlations so that an ascending sort puts each side's top peers first.
SIDES = {"most": -1, "least": 1}

PEER_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "side": pa.string(),
        "peer": pa.string(),
        "n_days": pa.int32(),
        "correlation": pa.float64(),
    }
)


def find_correlated_peers(
    df: DataFrame, name_col: str, n_peers: int, min_days: int
) -> DataFrame:
    """Return the ``most`` and ``least`` correlated peers of each series in the ``calendar`` column.

    Each pair is compared over the days where both have a value and needs at least ``min_days`` of
    overlap. Correlations are rounded to six decimals, and ties are broken by ascending peer name.
    """
    eligible = df.where(F.size(F.array_compact("calendar")) >= min_days)
    series, n_series = checkpoint_and_count(
        eligible.select(F.col(name_col).alias("name"), "calendar")
    )
    n_tasks = get_parallelism(df.sparkSession)
    n_blocks = math.ceil(max(n_series / SERIES_PER_BLOCK, math.sqrt(n_tasks)))
    blocks = (
        series.groupBy(F.pmod(F.hash("name"), F.lit(n_blocks)).alias("own"))
        .agg(collect_sorted_list(["name"], "calendar").alias("members"))
        .select("own", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))), "members")
    )
    queries = repartition_for_fanout(
        blocks.toDF("row", "column", "queries"), "row", "column"
    )
    candidates = repartition_for_fanout(
        blocks.toDF("column", "row", "others"), "row", "column"
    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, candidate_block in zip(batch["queries"], batch["others"]):
                yield from _find_peers_in_block(
                    query_block.values, candidate_block.values, n_peers, min_days
                )

    block_peers = queries.join(candidates, ["row", "column"]).mapInArrow(
        search_blocks, from_arrow_schema(PEER_SCHEMA)
    )
    sort_key = F.when(F.col("side") == "most", -F.col("correlation")).otherwise(
        F.col("correlation")
    )
    top_peers = top_k_rows(
        block_peers, [sort_key, "peer"], n_peers, "place", within=["name", "side"]
    )
    return top_peers.select(
        F.col("name").alias(name_col), "side", "place", "peer", "n_days", "correlation"
    )


def _find_peers_in_block(
    queries: pa.StructArray, candidates: pa.StructArray, n_peers: int, min_days: int
) -> Iterator[pa.RecordBatch]:
    (names, x, mask_x), (peers, y, mask_y) = _center_block(queries), _center_block(
        candidates
    )
    n_days = mask_x @ mask_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
        sum_sq_x = x**2 @ mask_y.T - sum_x**2 / n_days
        sum_sq_y = mask_x @ (y**2).T - sum_y**2 / n_days
        cross_products = x @ y.T - sum_x * sum_y / n_days
        correlations = np.round(cross_products / np.sqrt(sum_sq_x * sum_sq_y), DECIMALS)
    has_variance = np.minimum(sum_sq_x, sum_sq_y) > MIN_DEVIATION**2 * (n_days - 1)
    is_valid_pair = has_variance & (n_days >= min_days)
    if names[0] == peers[0]:
        np.fill_diagonal(is_valid_pair, False)
    for side, sign in SIDES.items():
        sorted_idx = np.argsort(
            np.where(is_valid_pair, sign * correlations, np.inf), kind="stable"
        )
        rows, ranks = np.nonzero(
            np.take_along_axis(is_valid_pair, sorted_idx[:, :n_peers], 1)
        )
        idx = rows, sorted_idx[rows, ranks]
        columns = [
            names[rows],
            [side] * len(rows),
            peers[idx[1]],
            n_days[idx],
            correlations[idx],
        ]
        yield pa.record_batch(columns, schema=PEER_SCHEMA)


def _center_block(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's names, mean-centred values (0 where missing) and 0/1 validity mask."""
    values = block.field("calendar").flatten().to_numpy(zero_copy_only=False)
    values = values.reshape(len(block), -1)
    centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    return (
        block.field("name").to_numpy(zero_copy_only=False),
        centred,
        1.0 - np.isnan(values),
    )
