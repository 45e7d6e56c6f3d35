"""Train a quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.filesystem import read_text_file, write_note
from tallyframe.llm.batches import apply_text_function
from tallyframe.llm.byte_cnn import ByteCnn
from tallyframe.llm.columns import unique_column_name, text_or_empty
from tallyframe.runtime import broadcast_if_small

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_SCORE = 0.3
N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout set. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_example_bytes: int = 12_000,
    n_steps: int = 300,
) -> ByteCnn:
    """Train the classifier on ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    The training sample is the ``max_examples`` labelled documents with the lowest id hashes, minus
    any larger than ``max_example_bytes``. Text is the only feature. Held-out documents, null ids
    and other label values are excluded. Duplicate labels count once; conflicting labels both
    count. With no training examples, the model predicts 0.5 for every text.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1) & ~is_held_out())
        .select("doc_id", "quality")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(broadcast_if_small(sampled_labels, max_examples), "doc_id")
        .filter(F.length("text") <= max_example_bytes)
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    return ByteCnn.fit(
        examples["text"].combine_chunks(), examples["quality"].to_numpy(), n_steps
    )


def score_quality(
    docs: DataFrame, model: ByteCnn, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability that each document's full text is high quality.

    Null text is treated as an empty string and scored normally. Rows are scored independently, so
    there is no shuffle and duplicate rows are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays([model.probabilities(texts)], [output_col])

    return apply_text_function(
        docs, lambda: score_batch, pa.struct({output_col: pa.float64()})
    )


def drop_low_quality(
    docs: DataFrame, model: ByteCnn, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def save_model(spark: SparkSession, model: ByteCnn, path: str) -> None:
    """Write the model weights to a new JSON file so later crawls can be scored consistently."""
    write_note(
        spark, path, json.dumps({k: v.tolist() for k, v in model._asdict().items()})
    )


def load_model(spark: SparkSession, path: str) -> ByteCnn:
    """Load a model written by :func:`save_model`."""
    weights = json.loads(read_text_file(spark, path))
    return ByteCnn(
        **{name: np.array(values, np.float32) for name, values in weights.items()}
    )
