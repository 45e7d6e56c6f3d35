"""Cashtag and hashtag extraction, and padded line formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag is a whole token of the upper-cased text, delimited by ASCII whitespace only. The patterns
# match the prefix before the lookbehind, so other characters cost only one comparison.
CASHTAG_PATTERN = r"\$(?<!\S\$)[A-Z]{1,5}(?!\S)"
HASHTAG_PATTERN = r"#(?<!\S#)[A-Z0-9_]++(?!\S)"


def extract_first_cashtag(text: Column | str) -> Column:
    """Extract the first cashtag in upper case, including ``$``, or an empty string if none."""
    return F.regexp_extract(F.upper(text), CASHTAG_PATTERN, 0)


def extract_cashtags(text: Column | str) -> Column:
    """Extract all cashtags in order of appearance, including duplicates."""
    return F.regexp_extract_all(F.upper(text), F.lit(CASHTAG_PATTERN), 0)


def hashtags(text: Column | str) -> Column:
    """Extract all hashtags in order of appearance, including duplicates."""
    return F.regexp_extract_all(F.upper(text), F.lit(HASHTAG_PATTERN), 0)


def strip_tag_prefix(tag: Column | str) -> Column:
    """Remove the leading ``$`` or ``#`` from a tag."""
    return F.substr(tag, F.lit(2))


def format_padded_line(fields: Sequence[tuple[Column | str, int]]) -> Column:
    """Format a tab-separated line, right-aligning each field to its width without truncation."""
    template = "\t".join(f"%{width or ''}s" for _, width in fields)
    return F.format_string(template, *(field for field, _ in fields))
