"""Detect license texts and notices using dictionary compression against known templates."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tallyframe.llm.batches import TextFunction, apply_text_function
from tallyframe.llm.license_templates import get_standard_templates

# Only text near these keywords is scanned, so every template must contain at least one.
PREFILTER_PATTERN = (
    r"(?i)licen[cs]|copyright|reserved|permission|redistribut|warrant|unencumbered"
    r"|creative\W+commons|under\W+(the\W+)?(cc|[al]?gpl)"
)
WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "https": "http",
}
SPELLING_VARIANTS |= {f"{name}v": name for name in ("gpl", "lgpl", "agpl")}
# Words that can be added to or removed from a one-line notice without changing its license.
FILLER_WORDS = frozenset(
    "a an the this is of terms and conditions license version licensed released distributed "
    "published provided available".split()
)
# Words that change what a longer license text permits when added or removed.
RESTRICTION_WORDS = frozenset(
    "no not non never only except without commercial noncommercial lesser affero".split()
)
NEGATION_WORDS = frozenset({"not", "never"})
MAX_NOTICE_WORDS = 15

# Candidates are verified in batches, best first, and must reach a fraction of their maximum saving.
N_TOP_CANDIDATES = 8
MIN_COMPRESSION_SAVING = 0.25
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_BTOPT,
    "min_match": 4,
    "window_log": 16,
}

DIFFERENCE_TYPE = pa.struct({"expected": pa.string(), "found": pa.string()})
FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "license_id": pa.string(),
        "wording": pa.string(),
        "saving": pa.float64(),
        "similarity": pa.float64(),
        "differences": pa.list_(DIFFERENCE_TYPE),
    }
)
RESULT_TYPE = pa.struct({"licenses": pa.list_(FINDING_TYPE)})


class LicenseTemplate:
    """A normalized license text and a compressor that uses it as a raw dictionary."""

    def __init__(
        self, license_id: str, text: str, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license_id = license_id
        self.words = [_normalize_word(word) for word in WORD_PATTERN.findall(text)]
        content = _words_to_bytes(self.words)
        self.compressor = _build_compressor(content)
        self.max_saved = max(
            1, len(baseline_compressor.compress(content)) - self.size_of(content)
        )
        # Double the normalized length to allow for comment markers and indentation.
        self.reach = 4 ** math.ceil(math.log(max(2 * len(content), 256), 4))

    def size_of(self, block: bytes) -> int:
        """Return the compressed size of ``block`` using this template as the dictionary."""
        return len(self.compressor.compress(block))


class LicenseMatch(NamedTuple):
    """A verified template match covering the word range ``[first, stop)`` of a block."""

    score: int
    first: int
    stop: int
    details: tuple


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column listing matches of ``templates``, given as (identifier, text).

    Each block around a keyword is compressed with every template in its size class as the
    dictionary. The templates with the highest savings are diffed word by word. A finding has:

    - ``start`` and ``end``, the code point offsets the list is sorted by, and the ``license_id``;
    - ``saving``: the compression saving as a fraction of the template's maximum;
    - ``differences`` as ``expected`` and ``found`` words, and the resulting ``similarity``;
    - ``wording``: ``exact``, ``reworded``, or ``altered`` if a restriction or a version differs.

    Longer texts must reach ``min_similarity``. One-line notices may differ only in filler words and
    must not be negated. Ties are broken by higher saving, then by template order. Null or empty
    text yields an empty list. Rows are scanned independently, so there is no shuffle and duplicate
    rows are preserved.
    """
    templates = get_standard_templates() if templates is None else list(templates)
    for license_id, text in templates:
        if not re.search(PREFILTER_PATTERN, text):
            raise ValueError(f"a template of {license_id} has no cue word")

    def build_scan_function() -> TextFunction:
        scanner = LicenseScanner(templates, min_similarity)

        def scan_batch(texts: pa.Array) -> pa.StructArray:
            results = [([],)] * len(texts)
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, PREFILTER_PATTERN)
            ):
                results[row] = (sorted(scanner.findings(texts[row].as_py())),)
            return pa.array(results, RESULT_TYPE)

        return scan_batch

    return apply_text_function(docs, build_scan_function, RESULT_TYPE)


class LicenseScanner:
    """Per-task license scanner that holds the template compressors."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self.min_similarity = min_similarity
        self.plain = _build_compressor()
        self.by_reach = defaultdict(list)
        for license_id, text in templates:
            template = LicenseTemplate(license_id, text, self.plain)
            self.by_reach[template.reach].append(template)

    def findings(self, text: str) -> Iterator[tuple]:
        """Yield findings, longest templates first so their opening notices aren't reported twice.

        The text is split into chunks sized by a template's ``reach``. A block is a chunk with a
        keyword plus its two neighbours, so runtime is linear in text length for any keyword count.
        """
        keyword_offsets = [
            keyword.start() for keyword in re.finditer(PREFILTER_PATTERN, text)
        ]
        is_matched = np.zeros(len(text), bool)
        for chunk_size in sorted(self.by_reach, reverse=True):
            for chunk_idx in sorted(
                {pos // chunk_size for pos in keyword_offsets if not is_matched[pos]}
            ):
                tokens = list(
                    WORD_PATTERN.finditer(
                        text,
                        max(chunk_idx - 1, 0) * chunk_size,
                        (chunk_idx + 2) * chunk_size,
                    )
                )
                words = [
                    "" if is_matched[token.start()] else _normalize_word(token[0])
                    for token in tokens
                ]
                while match := self._best_match(words, self.by_reach[chunk_size]):
                    words[match.first : match.stop] = [""] * (match.stop - match.first)
                    start = tokens[match.first].start()
                    end = tokens[match.stop - 1].end()
                    # A match starting in the next chunk may be truncated; leave it to that block.
                    if start < (chunk_idx + 1) * chunk_size:
                        is_matched[start:end] = True
                        yield start, end, *match.details

    def _best_match(
        self, words: list[str], templates: list[LicenseTemplate]
    ) -> LicenseMatch | None:
        block = _words_to_bytes(words)
        baseline_size = len(self.plain.compress(block))
        savings = [
            ((baseline_size - t.size_of(block)) / t.max_saved, t) for t in templates
        ]
        ranked = sorted(
            (pair for pair in savings if pair[0] >= MIN_COMPRESSION_SAVING),
            key=lambda x: -x[0],
        )
        for rank in range(0, len(ranked), N_TOP_CANDIDATES):
            candidates = ranked[rank : rank + N_TOP_CANDIDATES]
            matches = [
                self._confirmed(template, words, saving)
                for saving, template in candidates
            ]
            if any(matches):
                return max(filter(None, matches), key=lambda match: match.score)
        return None

    def _confirmed(
        self, template: LicenseTemplate, words: list[str], saving: float
    ) -> LicenseMatch | None:
        expected = template.words
        is_notice = len(expected) <= MAX_NOTICE_WORDS
        missing = set(expected).difference(words)
        n_present = sum(word not in missing for word in expected)
        if (
            (missing - FILLER_WORDS)
            if is_notice
            else n_present < self.min_similarity * len(expected)
        ):
            return None
        words = list(words)
        while (word_range := _find_densest_range(expected, words)) is not None:
            start, stop = word_range
            n_equal, differences = _diff_words(expected, words[start:stop])
            similarity = n_equal / max(len(expected), stop - start)
            if is_notice:
                changed = {
                    word
                    for pair in differences
                    for side in pair
                    for word in side.split()
                }
                is_negated = NEGATION_WORDS.intersection(
                    words[max(start - 2, 0) : start]
                )
                is_match = (
                    changed <= FILLER_WORDS and not is_negated and similarity >= 0.5
                )
            else:
                is_match = similarity >= self.min_similarity
            if is_match:
                details = (
                    template.license_id,
                    _classify_wording(differences),
                    saving,
                    similarity,
                )
                score = 3 * n_equal - len(expected) - (stop - start)
                return LicenseMatch(score, start, stop, (*details, differences))
            words[start:stop] = [""] * (stop - start)
        return None


def _build_compressor(content: bytes | None = None) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        hash_log=12, chain_log=12, **COMPRESSION_PARAMS
    )
    dictionary = content and zstandard.ZstdCompressionDict(
        content, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return SPELLING_VARIANTS.get(word, word)


def _words_to_bytes(words: Sequence[str]) -> bytes:
    """Join and encode words, with padding because zstd skips matching in an input's last bytes."""
    return f" {' '.join(filter(None, words))}        ".encode()


def _find_densest_range(
    expected: list[str], words: list[str]
) -> tuple[int, int] | None:
    """Return the word range with the best gap-penalized match score, or None if insignificant."""
    best_range = None
    best_score = min(2, len(expected) - 1)
    score = start = stop = 0
    for _, match_start, size in SequenceMatcher(
        None, expected, words, False
    ).get_matching_blocks()[:-1]:
        score -= (match_start - stop) / 2
        if score <= 0:
            score, start = 0, match_start
        score, stop = score + size, match_start + size
        if score > best_score:
            best_range, best_score = (start, stop), score
    return best_range


def _diff_words(
    expected: list[str], found: list[str]
) -> tuple[int, list[tuple[str, str]]]:
    """Return the number of matching words and an (expected, found) pair for each difference."""
    n_equal, differences = 0, []
    for tag, i1, i2, j1, j2 in SequenceMatcher(
        None, expected, found, False
    ).get_opcodes():
        if tag == "equal":
            n_equal += i2 - i1
        else:
            differences.append((" ".join(expected[i1:i2]), " ".join(found[j1:j2])))
    return n_equal, differences


def _classify_wording(differences: list[tuple[str, str]]) -> str:
    for expected, found in differences:
        if RESTRICTION_WORDS.intersection(f"{expected} {found}".split()) or re.search(
            r"\d", expected
        ):
            return "altered"
    return "reworded" if differences else "exact"
