"""Corpus reports that each run one operator and return one row per document.

When an operator produces new text or a long list, the report stores its SHA-256 so that two runs
can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, quality
from tallyframe.llm.boilerplate import remove_boilerplate
from tallyframe.llm.columns import text_or_empty
from tallyframe.llm.decontamination import find_contamination
from tallyframe.llm.jaccard_join import similarity_classes
from tallyframe.llm.license_scan import scan_licenses
from tallyframe.llm.repeated_spans import remove_repeated_spans
from tallyframe.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tallyframe.llm.tables import read_corpus_table
from tallyframe.llm.token_counts import count_tokens
from tallyframe.llm.vocabulary import get_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, with their offsets and wording."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        _count(F.col("licenses")).alias("n_findings"),
        F.array_join(_sorted_distinct("licenses.license_id"), ",").alias("license_ids"),
        F.to_json("licenses").alias("findings"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest of the pattern matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_secrets(kind)).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        F.sha2(format_spans(filter_secrets(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, in spans of at least 50 bytes."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and number of directly linked documents."""
    return similarity_classes(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir)
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, model).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds the context limit."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_corpus_table(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report digests of each document's token ids and of the text decoded from them."""
    tokenizer_path = get_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir), tokenizer_path, ["packed_ids", "decoded"]
    )
    return encoded.select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark passages and list the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        _count(F.col("overlaps")).alias("n_overlaps"),
        F.concat_ws(
            ",", _sorted_distinct("overlaps.item_id").cast("array<string>")
        ).alias("item_ids"),
        F.to_json("overlaps").alias("overlaps"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _sorted_distinct(values: str) -> Column:
    return F.sort_array(F.array_distinct(values))
