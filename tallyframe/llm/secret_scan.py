"""Detect and redact credentials in text using regex matching and structural validation."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyframe.llm.batches import apply_text_function
from tallyframe.llm.key_structures import (
    decode_base64,
    is_signed_token,
    match_private_key,
)

# Secret kinds detected by regex alone. Assigned values must also meet MIN_ASSIGNED_CHARS.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
MIN_ASSIGNED_CHARS = 6
SIGNED_TOKEN_PATTERN = re.compile(
    r"(?<![\w-])e[wy][\w-]{14,}\.[\w-]*\.[\w-]{16,}", re.ASCII
)
# Every detectable secret contains a match, so Arrow can prefilter a whole batch at once.
PREFILTER_PATTERN = (
    r"(?i:passw|secret|token|api_?key)|[A-Za-z0-9+/]{24}|AKIA|e[wy][\w-]{14,}\."
)

# Line separators within an encoded key: whitespace or JSON-escaped line breaks.
LINE_BREAK_PATTERN = r"(?:\s|\\[rn])"
# Large enough for a hex-encoded 32,768-bit RSA key.
MAX_KEY_CHARS = 1 << 16

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretSpan(NamedTuple):
    """A secret's kind and its half-open range ``[start, end)`` in code points."""

    kind: str
    start: int
    end: int


class KeyEncoding(NamedTuple):
    """A text encoding for keys. ``opening`` matches the encoded prefixes of known key formats."""

    digit: str
    bits_per_digit: int
    opening: str
    decode: Callable[[str], bytes]


KEY_ENCODINGS = (
    KeyEncoding(r"[A-Za-z0-9+/]", 6, "M|b3Bl|LS0t", decode_base64),
    KeyEncoding(
        r"[0-9A-Fa-f]",
        4,
        "30|6[Ff]70|2[Dd]2",
        lambda x: bytes.fromhex(x[: len(x) & ~1]),
    ),
)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and ``end``, with offsets in code points.

    Matches of :data:`SECRET_PATTERNS` are reported leftmost first and do not overlap within a
    kind. Base64 and hex candidates are also decoded, and reported only if they parse as a private
    key with consistent nested length fields (``rsa_key``, ``dsa_key``, ``ec_key``,
    ``pkcs8_key``, ``encrypted_key``, ``openssh_key``) or as a ``signed_token``.

    The array is sorted by start, with ties in the order listed here, and is empty for null or empty
    text. Rows are scanned independently, so there is no shuffle and duplicate rows are preserved.
    """
    result_type = pa.struct({"secrets": SPANS_TYPE})

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        return pa.array(
            [(spans,) for spans in _find_secrets_in_batch(texts)], result_type
        )

    return apply_text_function(docs, lambda: scan_batch, result_type)


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace the secrets that :func:`scan_secrets` detects in ``text`` with ``placeholder``.

    Overlapping secrets share one placeholder. Null text becomes an empty string.
    """
    result_type = pa.struct({"text": pa.string()})

    def redact_text(text: str, secrets: list[SecretSpan]) -> tuple[str]:
        segments, offset = [], 0
        for secret in secrets:
            if secret.start >= offset:
                segments.append(text[offset : secret.start])
            offset = max(offset, secret.end)
        return (placeholder.join([*segments, text[offset:]]),)

    def redact_batch(texts: pa.Array) -> pa.StructArray:
        return pa.array(
            map(redact_text, texts.to_pylist(), _find_secrets_in_batch(texts)),
            result_type,
        )

    return apply_text_function(docs, lambda: redact_batch, result_type)


def _find_secrets_in_batch(texts: pa.Array) -> list[list[SecretSpan]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row_index in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        text = texts[row_index].as_py()
        secrets = [*_find_pattern_matches(text), *_find_signed_tokens(text)]
        secrets += [
            key
            for encoding in KEY_ENCODINGS
            for key in _find_private_keys(text, encoding)
        ]
        spans_by_row[row_index] = sorted(secrets, key=lambda secret: secret.start)
    return spans_by_row


def _find_pattern_matches(text: str) -> Iterator[SecretSpan]:
    for kind, pattern in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[1]) >= MIN_ASSIGNED_CHARS:
                yield SecretSpan(kind, *match.span())


def _find_signed_tokens(text: str) -> Iterator[SecretSpan]:
    for match in SIGNED_TOKEN_PATTERN.finditer(text):
        if is_signed_token(match[0]):
            yield SecretSpan("signed_token", *match.span())


def _find_private_keys(text: str, encoding: KeyEncoding) -> Iterator[SecretSpan]:
    """Yield private key spans, using each key's declared length to exclude trailing text."""
    digit = encoding.digit
    start_pattern = re.compile(
        rf"(?:(?<!{digit})|(?<=\\n))(?:{encoding.opening}){digit}{{24}}"
    )
    line_pattern = re.compile(rf"{LINE_BREAK_PATTERN}*({digit}+)")
    offset = 0
    while candidate := start_pattern.search(text, offset):
        start, offset = candidate.span()
        lines, end = [], start
        while match := line_pattern.match(text, end, start + MAX_KEY_CHARS):
            lines.append(match)
            end = match.end()
        if key := match_private_key(
            encoding.decode("".join(match[1] for match in lines))
        ):
            kind, n_bytes = key
            digit_positions = [
                position for match in lines for position in range(*match.span(1))
            ]
            offset = (
                digit_positions[math.ceil(8 * n_bytes / encoding.bits_per_digit) - 1]
                + 1
            )
            offset += text.startswith("=", offset) + text.startswith("==", offset)
            yield SecretSpan(kind, start, offset)
