"""Exact token counting that skips BPE merges for pieces known to encode as a single token."""

from __future__ import annotations

from functools import lru_cache
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.batches import TextFunction, apply_text_function
from tallyframe.llm.vocabulary import Vocabulary, read_tokenizer_definition, memoize

RESULT_TYPE = pa.struct({"n_tokens": pa.int64()})


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizers library with ``add_special_tokens=False``.

    Pieces in :func:`whole_tokens` count as 1 via a set lookup; only the rest go through BPE. A
    special token in the text counts as 1, and null or empty text as 0. Rows are processed
    independently, so there is no shuffle and duplicate rows are preserved.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    single_token_pieces = whole_tokens(definition)

    def build_counter() -> TextFunction:
        vocabulary = Vocabulary(definition)
        count_piece_tokens = memoize(lambda piece: len(vocabulary.merge(piece)))

        def count_text_tokens(text: str) -> tuple[int]:
            total = 0
            for pieces in vocabulary.pieces(text):
                bpe_pieces = list(filterfalse(single_token_pieces.__contains__, pieces))
                total += (
                    len(pieces)
                    - len(bpe_pieces)
                    + sum(map(count_piece_tokens, bpe_pieces))
                )
            return (total,)

        return lambda texts: pa.array(
            map(count_text_tokens, texts.to_pylist()), RESULT_TYPE
        )

    return apply_text_function(docs, build_counter, RESULT_TYPE)


@lru_cache(maxsize=4)
def whole_tokens(definition: str) -> frozenset[str]:
    """Return the vocabulary strings that encode as a single token, verified by running BPE.

    Vocabulary membership is not enough, because a higher-priority merge can make a token
    unreachable. The check is independent of the corpus and runs once, before any task starts.
    """
    vocabulary = Vocabulary(definition)
    return frozenset(
        text for text in vocabulary.spellings() if len(vocabulary.merge(text)) == 1
    )
