"""Tests for the corpus pipeline on a small synthetic corpus that includes low-quality documents."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyframe.llm.queries import ENCODING_TOKENIZER
from tallyframe.llm.tables import SCHEMAS, read_corpus_table
from tallyframe.llm.vocabulary import get_tokenizer_path
from tests.llm.corpora import random_text, replace_words
from tests.support import create_df

FOOTER = "and that is all for today"
CLEAN = range(12)
JUNK = 20
COPY = 21
NEAR_COPY = 22
LEAK = 23
ONLY_FOOTER = 24


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {n: f"{random_text(n, 150)}\n{FOOTER}" for n in CLEAN} | {
        JUNK: random_text(JUNK, 90).replace(" ", "### "),
        COPY: random_text(3, 150),
        NEAR_COPY: replace_words(random_text(4, 150), {70}),
        LEAK: f"{random_text(LEAK, 90)} {replace_words(random_text(-99, 30), {9, 19})}",
        ONLY_FOOTER: FOOTER,
    }
    texts |= {n: random_text(n, 90).replace(" ", "### ") for n in range(100, 110)}
    tables = {
        "documents": [
            (n, text, "en", f"site{n}", len(text)) for n, text in texts.items()
        ],
        "labels": [
            (n, int(n < 100), 0) for n in [*CLEAN, ONLY_FOOTER, *range(100, 110)]
        ],
        "benchmark": [(0, random_text(-99, 30))],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        create_df(spark, SCHEMAS[name], rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, corpus_dir, tmp_path
):
    result = sorted(
        corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/stages").collect()
    )
    input_df, dropped_ids = read_corpus_table(spark, corpus_dir), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        assert output_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_df.join(output_df, "doc_id", "anti").collect()}
        )
        input_df = output_df
    assert dropped_ids == [
        {JUNK, *range(100, 110)},
        {ONLY_FOOTER},
        {COPY, NEAR_COPY},
        {LEAK},
    ]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(ENCODING_TOKENIZER))
    assert [row.text for row in result[1:]] == [random_text(n, 150) for n in CLEAN[1:]]
    for row in result:
        assert row.token_ids == tokenizer.encode(row.text, add_special_tokens=False).ids
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    rows = [
        (None,) * 5,
        (1, "", None, None, None),
        *[(2, random_text(2, 20_000), "en", "a", 1)] * 2,
    ]
    extra_columns = dict.fromkeys(
        ["score", "n_removed", "overlaps", "row", "_key", "a.b"], F.lit("mine")
    )
    docs_df = create_df(spark, SCHEMAS["documents"], rows).withColumns(extra_columns)
    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    result_rows = result_df.collect()
    assert sum(row.doc_id == 2 for row in result_rows) == (
        1 if name == "ngram_jaccard_join" else 2
    )
    assert {row[column] for row in result_rows for column in extra_columns} == {"mine"}
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
