"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of letters, marks and digits. Han text has no spaces, so each character counts as a word.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\u3400-\u9fff]]+|[\u3400-\u9fff]"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the text, for use as a join key."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def split_words(text: Column) -> Column:
    """Split text into lowercase words, dropping punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if nested lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def index_range(n: Column, step: int = 1) -> Column:
    """Return ``range(0, n, step)`` as an array, which is empty unless ``n`` is positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(step))).otherwise(F.array())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with one top-level column per field."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
