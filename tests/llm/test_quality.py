import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyframe.llm import quality
from tallyframe.llm.byte_cnn import CHUNK, ByteCnn, ChunkLayout
from tallyframe.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_docs,
    random_text,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed):
    """Generate low-quality text: symbol noise for odd seeds, one repeated word for even seeds."""
    return (
        random_text(seed, 60).replace(" ", "### ")
        if seed % 2
        else f"{random_text(seed, 1)} " * 60
    )


@pytest.fixture(scope="module")
def model():
    texts = [*(random_text(n, 60 + 9 * n) for n in range(40)), *map(junk, range(40))]
    return ByteCnn.fit(pa.array(texts), np.repeat([1, 0], 40), n_steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        *(x + rng.normal(0, 0.05, x.shape) for x in ByteCnn.untrained(rng))
    )
    texts = pa.array([random_text(0, 200), junk(1), junk(2), "", "é"])
    labels = np.array([1, 0, 0, 1, 0])

    def loss(weights):
        return -np.log(
            np.abs(1 - labels - ByteCnn(*weights).probabilities(texts))
        ).mean()

    for i, gradient in enumerate(network.gradients(texts, labels)):
        step = rng.normal(0, 1e-8, gradient.shape)
        weights_plus, weights_minus = (
            [*network[:i], network[i] + x, *network[i + 1 :]] for x in (step, -step)
        )
        assert (loss(weights_plus) - loss(weights_minus)) / 2 == pytest.approx(
            (gradient * step).sum(), 1e-3, 1e-15
        )


@pytest.mark.parametrize("size", [0, 1, CHUNK, CHUNK + 1, 5000])
def test_overlapping_chunks_cover_entire_text(size):
    chunks = ChunkLayout.of(pa.array(["x" * size]))
    assert (chunks.starts[0], chunks.starts[-1] + chunks.lengths[-1]) == (0, size)
    assert (np.diff(chunks.starts) < CHUNK).all()


def test_drops_long_document_with_low_quality_suffix(spark, model):
    clean_text = random_text(99, 100_000)
    docs_df = make_docs(
        spark,
        [
            clean_text,
            clean_text + junk(101) + junk(103),
            junk(104),
            random_text(98, 20),
        ],
    )
    assert collect_column_by_id(quality.drop_low_quality(docs_df, model), "doc_id") == [
        0,
        3,
    ]


def test_batch_scores_match_individual_scores(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(7, 300), junk(7)]
    scores = collect_column_by_id(
        quality.score_quality(make_docs(spark, texts).coalesce(1), model), "score"
    )
    individual_scores = [
        model.probabilities(pa.array([text or ""]))[0] for text in texts
    ]
    assert scores == pytest.approx(individual_scores, abs=1e-5) and all(
        0 <= score <= 1 for score in scores
    )


def test_training_ignores_held_out_duplicate_and_invalid_labels(spark):
    docs_df = make_docs(
        spark, [junk(n) if n % 3 else random_text(n, 50) for n in range(40)]
    )
    held_out_ids = [n for n in range(30) if zlib.crc32(str(n).encode()) % 5 == 0]
    labels = [(n, int(n % 3 == 0)) for n in range(30) if n not in held_out_ids]
    noisy_labels = [
        *labels,
        *labels,
        *((n, 1) for n in held_out_ids),
        (None, 1),
        (31, None),
        (32, 7),
        (99, 0),
    ]
    baseline = quality.train_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), n_steps=3
    )
    noisy = quality.train_quality_model(
        docs_df.union(docs_df), create_df(spark, LABELS_SCHEMA, noisy_labels), n_steps=3
    )
    assert (
        held_out_ids
        and baseline.output.any()
        and all(map(np.array_equal, baseline, noisy))
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_docs(spark, ["some text", None])
    untrained_model = quality.train_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_column_by_id(
        quality.score_quality(docs_df, untrained_model), "score"
    ) == [0.5, 0.5]


def test_model_save_load_round_trip(spark, model, tmp_path):
    quality.save_model(spark, model, f"{tmp_path}/model.json")
    assert all(
        map(np.array_equal, model, quality.load_model(spark, f"{tmp_path}/model.json"))
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out_pdf = (
        quality_scores(spark, sample_dir).toPandas().merge(labels_pdf).query("held_out")
    )
    is_correct = held_out_pdf.predicted == held_out_pdf.quality
    assert is_correct[held_out_pdf.quality == 1].mean() > 0.98
    assert is_correct[held_out_pdf.quality == 0].mean() > 0.9
