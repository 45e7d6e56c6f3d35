"""Declarative layouts that parse ``raw_line`` into typed columns in batch or streaming queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.arrays import prevent_inlining
from tallyframe.functions.numbers import is_finite

WELL_FORMED_COLUMN = "well_formed"


@dataclass(frozen=True)
class FieldType:
    """A Spark type and the regex that a field must match to be parsed as that type."""

    spark_type: str
    pattern: str | None = None

    def accepts(self, text: Column) -> Column:
        """Check that the text matches the pattern and its value is within the type's range."""
        value = text.try_cast(self.spark_type)
        in_range = (
            is_finite(value) if self.spark_type == "double" else value.isNotNull()
        )
        return text.rlike(rf"^(?:{self.pattern})\z") & in_range


TEXT = FieldType("string")
INTEGER = FieldType("int", r"[+-]?[0-9]+")
SERIAL_NUMBER = FieldType("bigint", r"[0-9]+")
NUMBER = FieldType(
    "double", r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
)
PADDED_NUMBER = FieldType("double", f" *{NUMBER.pattern} *")


class Layout(ABC):
    """Base class for parsing text lines into typed fields."""

    @abstractmethod
    def inspect(self, lines: DataFrame) -> DataFrame:
        """Return every line with its parsed fields and a non-null ``well_formed`` flag."""

    def decode(self, lines: DataFrame, *, skip_malformed: bool = False) -> DataFrame:
        """The lines with their fields. A malformed line fails the job unless it may be skipped."""
        predicate = F.col(WELL_FORMED_COLUMN)
        if not skip_malformed:
            error_message = F.concat(F.lit("malformed line: "), "raw_line")
            predicate = F.when(predicate, True).otherwise(F.raise_error(error_message))
        return self.inspect(lines).filter(predicate).drop(WELL_FORMED_COLUMN)

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return the lines that :meth:`decode` can't parse, unchanged."""
        return (
            self.inspect(lines)
            .filter(~F.col(WELL_FORMED_COLUMN))
            .select(*lines.columns)
        )


class FixedWidthField(NamedTuple):
    """A fixed-width field at a 1-based character position, numeric if ``digits`` is set."""

    name: str
    start: int
    length: int
    digits: bool = False

    @property
    def spark_type(self) -> str:
        """The narrowest type that holds any value of the field."""
        if not self.digits:
            return "string"
        return (
            "int"
            if self.length <= 9
            else "bigint" if self.length <= 18 else "decimal(38,0)"
        )


@dataclass(frozen=True)
class FixedWidthLayout(Layout):
    """Fixed-width fields, listed left to right. Gaps and trailing characters are ignored."""

    spans: Sequence[FixedWidthField]

    def __post_init__(self) -> None:
        for prev_field, field in pairwise(self.spans):
            if field.start < prev_field.start + prev_field.length:
                raise ValueError(f"field {field.name} overlaps the field before it")

    def inspect(self, lines: DataFrame) -> DataFrame:
        line = F.col("raw_line")
        is_ascii = prevent_inlining(line.rlike(self._pattern(r"\p{ASCII}")))
        well_formed = F.col("_is_ascii") | line.rlike(self._pattern("."))
        return lines.withColumn("_is_ascii", is_ascii).select(
            *lines.columns,
            *map(self._field, self.spans),
            well_formed.alias(WELL_FORMED_COLUMN),
        )

    @staticmethod
    def _field(field: FixedWidthField) -> Column:
        """Extract a field, slicing ASCII lines by byte to avoid counting characters per field."""
        substr_args = f"{field.start}, {field.length}"
        byte_slice_sql = f"string(substr(binary(raw_line), {substr_args}))"
        text_sql = f"if(_is_ascii, {byte_slice_sql}, substr(raw_line, {substr_args}))"
        return F.expr(f"try_cast({text_sql} as {field.spark_type}) as `{field.name}`")

    def _pattern(self, char_class: str) -> str:
        pattern, position = "(?s)^", 1
        for field in self.spans:
            pattern += char_class * (field.start - position)
            pattern += (r"\d" if field.digits else char_class) * field.length
            position = field.start + field.length
        return pattern


@dataclass(frozen=True)
class _SplitLayout(Layout):
    fields: Mapping[str, FieldType]
    allow_extra_fields: bool = True

    @abstractmethod
    def _pieces(self, line: Column) -> Column:
        """Split the line into an array of tokens, starting with the declared fields."""

    @abstractmethod
    def _holds_a_field(self, token: Column) -> Column:
        """Check whether the nullable token after the declared fields counts as an extra field."""

    def inspect(self, lines: DataFrame) -> DataFrame:
        *tokens, remainder = (
            F.get("_pieces", index) for index in range(len(self.fields) + 1)
        )
        is_complete = tokens[-1] != ""
        has_extra = self._holds_a_field(remainder)
        well_formed = (
            is_complete | has_extra
            if self.allow_extra_fields
            else is_complete & ~has_extra
        )
        parsed_cols = []
        for token, (name, field_type) in zip(tokens, self.fields.items()):
            if field_type.pattern is not None:
                well_formed &= field_type.accepts(token)
            parsed_cols.append(token.try_cast(field_type.spark_type).alias(name))
        return lines.withColumn(
            "_pieces", prevent_inlining(self._pieces(F.col("raw_line")))
        ).select(
            *lines.columns,
            *parsed_cols,
            well_formed.eqNullSafe(True).alias(WELL_FORMED_COLUMN),
        )


@dataclass(frozen=True)
class DelimitedLayout(_SplitLayout):
    """Fields split on each separator, without quoting or trimming. Ignores trailing separators."""

    separator: str = "\t"

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator.isalnum():
            raise ValueError(
                "the separator must be one character that is no letter or digit"
            )

    def _pieces(self, line: Column) -> Column:
        return F.split(line, "\\" + self.separator, len(self.fields) + 1)

    def _holds_a_field(self, token: Column) -> Column:
        return token.isNotNull() & (F.replace(token, F.lit(self.separator)) != "")


@dataclass(frozen=True)
class SpaceSeparatedLayout(_SplitLayout):
    """Fields separated by one or more spaces, with surrounding control characters stripped."""

    def _pieces(self, line: Column) -> Column:
        return F.regexp_extract_all(
            line, F.lit(r"[^\x00-\x20](?:[^ ]*[^\x00-\x20])?"), 0
        )

    def _holds_a_field(self, token: Column) -> Column:
        return token.isNotNull()
