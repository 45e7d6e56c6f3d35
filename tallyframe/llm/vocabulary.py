"""A byte-level BPE tokenizer that exposes pre-tokenization and merging as separate steps."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import Any

import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

# Characters that Python and the tokenizers library classify, compose and lowercase identically
# across Unicode versions: Latin, Greek except capital sigma, Cyrillic, punctuation, kana and Han.
STABLE_UNICODE_RANGES = (
    (0x0000, 0x03A2),
    (0x03A4, 0x052F),
    (0x1E00, 0x1EFF),
    (0x2000, 0x2064),
    (0x3000, 0x3029),
    (0x3041, 0x30FF),
    (0x4E00, 0x9FA5),
)
WHITESPACE_CHARS = r"\t-\r \x85\xa0\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pre-tokenization regex templates, with L for letters, N for digits and S for whitespace.
BYTE_LEVEL_SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
WORD_END_SPLIT_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# With either pattern, it is safe to split text before a space that follows non-whitespace.
SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S) ")
PASSAGE_CHARS = 1 << 16
# Per-task cache limits on entry count and piece length, which keep it to tens of megabytes.
MEMORY_PIECES, MEMORY_PIECE_CHARS = 250_000, 48


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read and validate a tokenizer's JSON on the driver, to be serialized with the tasks.

    Two configurations are supported: byte-level BPE whose tokens include their leading space, and
    lowercase BPE with an end-of-word suffix. Any other raises ``ValueError``.
    """
    definition = Path(path).read_text(encoding="utf-8")
    _get_split_pattern(json.loads(definition))
    return definition


def memoize(compute: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap ``compute`` in a bounded cache keyed by piece."""
    return _BoundedCache(compute).__getitem__


class _BoundedCache(dict):
    def __init__(self, compute: Callable[[str], Any]):
        self._compute = compute

    def __missing__(self, piece: str) -> Any:
        value = self._compute(piece)
        if len(piece) <= MEMORY_PIECE_CHARS:
            if len(self) == MEMORY_PIECES:
                self.clear()
            self[piece] = value
        return value


class Vocabulary:
    """The individual tokenizer steps. A *piece* is a pre-token or special token, as plain text."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        merges, model["merges"] = model["merges"], []
        # The library tokenizer only normalizes, pre-tokenizes and decodes, so it needs no merges.
        self._library = Tokenizer.from_str(json.dumps(config))
        self._word_end = model["end_of_word_suffix"] or ""
        pairs = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
        ]
        # Disable the BPE cache: it outlives the model, so worker memory would grow with every task.
        build_model = partial(BPE, model["vocab"], pairs, cache_capacity=0)
        self._closed_model = self._open_model = build_model()
        if self._word_end:
            self._closed_model = build_model(end_of_word_suffix=self._word_end)
        self._lowers = config["normalizer"] is not None
        self._split = re.compile(
            _get_split_pattern(config).format(**_character_classes())
        ).findall
        self._unsettled = re.compile(f"[^{_character_class(STABLE_UNICODE_RANGES)}]")
        self._symbols = _byte_symbols()

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        ids = self._library.get_vocab()
        self.tokens = sorted(ids, key=ids.get)
        self.token_array = pa.array(self.tokens)
        if ids[self.tokens[-1]] != len(ids) - 1:
            raise ValueError("the tokenizer's ids have gaps")

    def pieces(self, text: str) -> Iterator[list[str]]:
        """Yield the pieces of ``text`` in order, in chunks to limit memory use on long texts."""
        for segment in self._special.split(text):
            if segment in self.special_ids:
                yield [segment]
                continue
            start = 0
            while boundary := SAFE_SPLIT_PATTERN.search(segment, start + PASSAGE_CHARS):
                yield self._pre_tokens(segment[start : boundary.start()])
                start = boundary.start()
            yield self._pre_tokens(segment[start:])

    def merge(self, piece: str, is_open: bool = False) -> list[int]:
        """Encode a piece as token IDs. ``is_open`` marks a truncated piece with no word ending."""
        if piece in self.special_ids:
            return [self.special_ids[piece]]
        model = self._open_model if is_open else self._closed_model
        symbols = piece.encode().decode("latin-1").translate(self._symbols)
        return [token.id for token in model.tokenize(symbols)]

    def merge_again(self, ids: Sequence[int]) -> list[int]:
        """Re-encode the bytes of adjacent tokens from a single piece."""
        joined_tokens = "".join(self.tokens[token_id] for token_id in ids)
        symbols = joined_tokens.removesuffix(self._word_end)
        model = self._open_model if symbols == joined_tokens else self._closed_model
        return [token.id for token in model.tokenize(symbols)]

    def spellings(self) -> Iterator[str]:
        """Yield each token's decoded text, skipping tokens with partial UTF-8 characters."""
        symbol_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(self._symbols)
        }
        for token in self.tokens:
            try:
                raw = (
                    token.removesuffix(self._word_end)
                    .translate(symbol_to_byte)
                    .encode("latin-1")
                )
                yield raw.decode()
            except UnicodeError:
                continue

    @property
    def decodes_by_joining(self) -> bool:
        """Whether decoding only joins the tokens with spaces."""
        return self._library.decoder is None

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token IDs to text, including special tokens."""
        return self._library.decode(ids, skip_special_tokens=False)

    def _pre_tokens(self, chunk: str) -> list[str]:
        if not self._unsettled.search(chunk):
            if not self._lowers:
                return self._split(chunk)
            normalized = unicodedata.normalize("NFC", chunk).lower()
            if not self._unsettled.search(normalized):
                return self._split(normalized)
        if self._lowers:
            chunk = self._library.normalizer.normalize_str(chunk)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(chunk)
        return [chunk[start:end] for _, (start, end) in pre_tokens]


def _get_split_pattern(config: dict) -> str:
    model, normalizer, pre_tokenizer = (
        config[k] for k in ("model", "normalizer", "pre_tokenizer")
    )
    unsupported_options = [
        model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[k] for k in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    byte_level_step = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
    }
    word_pattern = {
        "Regex": WORD_END_SPLIT_PATTERN.format(L=r"\p{L}", N=r"\p{N}", S=r"\s")
    }
    word_steps = [
        {
            "type": "Split",
            "pattern": word_pattern,
            "behavior": "Removed",
            "invert": True,
        },
        {**byte_level_step, "use_regex": False},
    ]
    if model["type"] == "BPE" and not any(unsupported_options):
        if normalizer is None and pre_tokenizer == {
            **byte_level_step,
            "use_regex": True,
        }:
            return BYTE_LEVEL_SPLIT_PATTERN
        is_lowercase = normalizer == {
            "type": "Sequence",
            "normalizers": LOWERCASE_NORMALIZERS,
        }
        if is_lowercase and pre_tokenizer == {
            "type": "Sequence",
            "pretokenizers": word_steps,
        }:
            return WORD_END_SPLIT_PATTERN
    raise ValueError(
        "the tokenizer is neither plain byte-level BPE nor lower-case word-end BPE"
    )


def _character_class(ranges: Sequence[Sequence[int]]) -> str:
    return "".join(rf"\u{first:04x}-\u{last:04x}" for first, last in ranges)


def _character_classes() -> dict[str, str]:
    """Build regex classes for letters, digits and whitespace in :data:`STABLE_UNICODE_RANGES`."""
    ranges_by_category = {"L": [], "N": []}
    for first, last in STABLE_UNICODE_RANGES:
        for code_point in range(first, last + 1):
            ranges = ranges_by_category.get(unicodedata.category(chr(code_point))[0])
            if ranges and ranges[-1][1] == code_point - 1:
                ranges[-1][1] = code_point
            elif ranges is not None:
                ranges.append([code_point, code_point])
    return {
        "S": WHITESPACE_CHARS,
        **{
            name: _character_class(ranges)
            for name, ranges in ranges_by_category.items()
        },
    }


def _byte_symbols() -> str:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest to 256 and up."""
    fallback_codes = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return "".join(
        chr(byte if is_visible[byte] else next(fallback_codes)) for byte in range(256)
    )
