"""Tests that every operator handles empty tables, duplicate rows and conflicting column names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import boilerplate, bpe, decontamination, jaccard_join, quality
from tallyframe.llm.byte_cnn import ByteCnn
from tallyframe.llm.fingerprints import with_sketch
from tallyframe.llm.license_scan import scan_licenses
from tallyframe.llm.queries import ENCODING_TOKENIZER
from tallyframe.llm.repeated_spans import remove_repeated_spans
from tallyframe.llm.secret_scan import scan_secrets
from tallyframe.llm.tables import SCHEMAS
from tallyframe.llm.token_counts import count_tokens
from tallyframe.llm.vocabulary import get_tokenizer_path
from tests.llm.corpora import random_text
from tests.support import assert_scalable_plan, create_df

CONFLICTING_COLUMNS = (
    "licenses secrets score sketch n_tokens token_ids overlaps n_removed n_lines n_bytes kept "
    "component_id digest block words line line_hash site row_key count row key result _result "
    "_KEY __key _digest _numbers _alignments _score a.b"
).split()


def contamination(docs):
    benchmark_df = create_df(
        docs.sparkSession, SCHEMAS["benchmark"], [(1, random_text(0, 20))]
    )
    return decontamination.find_contamination(docs, benchmark_df)


COLUMN_ADDING_TRANSFORMS = {
    "licenses": scan_licenses,
    "secrets": scan_secrets,
    "score": lambda docs: quality.score_quality(
        docs, ByteCnn.untrained(np.random.default_rng(0))
    ),
    "sketch": with_sketch,
    "n_tokens": lambda docs: count_tokens(docs, get_tokenizer_path(ENCODING_TOKENIZER)),
    "token_ids": lambda docs: bpe.encode(
        docs, get_tokenizer_path(ENCODING_TOKENIZER), leaf_chars=99
    ),
    "overlaps": contamination,
    "n_lines n_removed": boilerplate.remove_boilerplate,
}
STANDALONE_TRANSFORMS = {
    "kept": remove_repeated_spans,
    "component_id": jaccard_join.similarity_classes,
}


@pytest.mark.parametrize("outputs", [*COLUMN_ADDING_TRANSFORMS, *STANDALONE_TRANSFORMS])
def test_handles_nulls_duplicates_and_conflicting_column_names(spark, outputs):
    rows = [
        (None,) * 5,
        (1, "", None, "a", 0),
        *[(2, random_text(0, 40), "en", "a", None)] * 2,
    ]
    docs = create_df(spark, SCHEMAS["documents"], rows)
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    result_df = (COLUMN_ADDING_TRANSFORMS | STANDALONE_TRANSFORMS)[outputs](docs)
    assert_scalable_plan(result_df)
    actual = result_df.collect()
    assert len(actual) == len(rows) and len(set(result_df.columns)) == len(
        result_df.columns
    )
    if outputs in COLUMN_ADDING_TRANSFORMS:
        changed_columns = {
            name
            for row in actual
            for name in CONFLICTING_COLUMNS
            if row[name] != "mine"
        }
        assert changed_columns == set(outputs.split())


@pytest.mark.parametrize("outputs", [*COLUMN_ADDING_TRANSFORMS, *STANDALONE_TRANSFORMS])
def test_empty_input_returns_no_rows(spark, tmp_path, outputs):
    create_df(spark, SCHEMAS["documents"], []).write.parquet(f"{tmp_path}/empty")
    result_df = (COLUMN_ADDING_TRANSFORMS | STANDALONE_TRANSFORMS)[outputs](
        spark.read.parquet(f"{tmp_path}/empty")
    )
    assert result_df.collect() == [] and set(outputs.split()) <= set(result_df.columns)
