"""Filter, deduplicate and tokenize raw documents for model training.

Each stage takes the previous stage's output and the directory of the corpus tables. All stages
except the last preserve the input columns, including any extra ones. Null text is treated as an
empty string, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe
from tallyframe.llm.boilerplate import strip_boilerplate
from tallyframe.llm.columns import unique_column_name, text_or_empty
from tallyframe.llm.decontamination import drop_contaminated
from tallyframe.llm.jaccard_join import drop_near_duplicates
from tallyframe.llm.quality import drop_low_quality, train_quality_model
from tallyframe.llm.queries import ENCODING_TOKENIZER
from tallyframe.llm.tables import read_corpus_table
from tallyframe.llm.vocabulary import get_tokenizer_path
from tallyframe.runtime import new_shared_path, start_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels.

    Duplicates are either all kept or all dropped.
    """
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(
        docs, train_quality_model(read_corpus_table(spark, sf_dir), labels_df)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines shared by many sources and update ``n_chars``.

    Each such line is kept only in its first document. Documents that become blank are dropped,
    while those that were already blank are kept unchanged.
    """
    was_blank_col = unique_column_name(docs, "was_blank")
    is_blank = ~text_or_empty().rlike(r"\S")
    stripped_df = strip_boilerplate(
        docs.withColumn(was_blank_col, is_blank), keep_first=True
    )
    filtered_df = stripped_df.filter(F.col(was_blank_col) | ~is_blank).drop(
        was_blank_col
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, replacing any existing columns with those names."""
    encoded_df = bpe.encode(docs, get_tokenizer_path(ENCODING_TOKENIZER))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    ``output`` must be a new directory and defaults to one under ``spark.checkpoint.dir``.
    """
    output = output or new_shared_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tables of the stages")
    arguments = parser.parse_args()
    run(start_session("corpus pipeline"), arguments.data_dir, arguments.output)
