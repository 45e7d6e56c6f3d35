import hashlib
import json
import random
import struct

import pytest
from tokenizers import Tokenizer

from tallyframe.llm import bpe, queries, vocabulary
from tallyframe.llm.token_counts import count_tokens, whole_tokens
from tallyframe.llm.vocabulary import (
    STABLE_UNICODE_RANGES,
    Vocabulary,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_docs,
    random_text,
    read_sample_texts,
)
from tests.support import create_df, get_query_plan

TEXT_FRAGMENTS = [
    *(
        "the",
        "The",
        "ing",
        "a",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "İ",
        "ΟΔΟΣ",
        "東京",
        "한글",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "'s",
        "'",
        "'LL",
        "!",
        "12",
        "½",
        "🙂",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"),
]


@pytest.fixture(
    params=[queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER], scope="module"
)
def path(request):
    return get_tokenizer_path(request.param)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


def make_edge_case_texts():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(200)
    ]
    long_pieces = [
        "a" * 1001,
        "ab" * 300,
        "=" * 700,
        " " * 300,
        random_text(1, 300).replace(" ", ""),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        *long_pieces,
        *long_pieces,
        "".join(rng.choices("ae", k=2000)),
    ]


def test_tokenization_matches_reference_for_stable_unicode_ranges(path):
    vocab = Vocabulary(read_tokenizer_definition(path))
    characters = [
        chr(code)
        for first, last in STABLE_UNICODE_RANGES
        for code in range(first, last + 1)
    ]
    texts = [f"a{x}1{x}!{x}\t{x}  {x}\N{COMBINING ACUTE ACCENT}" for x in characters]
    actual = [
        [
            token_id
            for pieces in vocab.pieces(text)
            for piece in pieces
            for token_id in vocab.merge(piece)
        ]
        for text in texts
    ]
    assert actual == reference_token_ids(path, texts)


def test_passage_size_does_not_affect_pretokenization(path, monkeypatch):
    vocab = Vocabulary(read_tokenizer_definition(path))
    texts = [text or "" for text in make_edge_case_texts()]
    expected = [sum(vocab.pieces(text), []) for text in texts]
    monkeypatch.setattr(vocabulary, "PASSAGE_CHARS", 1)
    assert [sum(vocab.pieces(text), []) for text in texts] == expected


def test_token_counts_match_reference_without_shuffle(spark, path):
    texts = [*make_edge_case_texts(), random_text(0, 30_000)]
    counts_df = count_tokens(make_docs(spark, texts), path)
    assert collect_column_by_id(counts_df, "n_tokens") == list(
        map(len, reference_token_ids(path, texts))
    )
    assert "Exchange" not in get_query_plan(counts_df)


def test_whole_tokens_excludes_entries_unreachable_by_merges():
    config = json.loads(
        read_tokenizer_definition(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    config["added_tokens"] = []
    config["model"]["vocab"] = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    assert whole_tokens(json.dumps(config)) == {"a", "b", "c", "ab", "bc"}


def test_rejects_unsupported_tokenizer(tmp_path, path):
    config = json.loads(read_tokenizer_definition(path)) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neither"):
        read_tokenizer_definition(tmp_path / "other.json")


@pytest.mark.parametrize("leaf_chars", [3, 50, bpe.LEAF_CHARS])
def test_encoding_and_decoding_match_reference_for_any_leaf_size(
    spark, path, leaf_chars
):
    texts = [
        *make_edge_case_texts(),
        random_text(0, leaf_chars),
        random_text(1, leaf_chars).replace(" ", ""),
    ]
    encoded_df = bpe.encode(
        make_docs(spark, texts), path, list(bpe.OUTPUT_TYPES), leaf_chars
    )
    tokenizer = Tokenizer.from_file(path)
    assert [row[2:] for row in sorted(encoded_df.collect())] == [
        (
            ids,
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for ids in reference_token_ids(path, texts)
    ]


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path(queries.COUNTING_TOKENIZER)
    texts = make_edge_case_texts()
    decoded_df = bpe.decode(bpe.encode(make_docs(spark, texts), path), path)
    assert collect_column_by_id(decoded_df, "decoded") == [text or "" for text in texts]


def test_decoding_skips_null_and_invalid_token_ids(spark, path):
    rows = [(0, None), (1, []), (2, [64, None, -1, 999_999, 65])]
    decoded_df = bpe.decode(
        create_df(spark, "doc_id bigint, token_ids array<int>", rows), path
    )
    assert collect_column_by_id(decoded_df, "decoded") == [
        "",
        "",
        Tokenizer.from_file(path).decode([64, 65]),
    ]


def test_token_count_report_on_sample_data(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    counts = map(
        len,
        reference_token_ids(
            get_tokenizer_path(queries.COUNTING_TOKENIZER), texts.values()
        ),
    )
    assert sorted(queries.document_token_counts(spark, sample_dir).collect()) == [
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]


def test_round_trip_report_on_sample_data(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    path = get_tokenizer_path(queries.ENCODING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, ids in zip(texts, reference_token_ids(path, texts.values())):
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in outputs))
        )
    assert sorted(queries.encoding_round_trip(spark, sample_dir).collect()) == expected
