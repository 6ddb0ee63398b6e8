"""Decoding of ``;``-delimited extract lines, bound by position.

The rules follow a Hive text table: fields are split on every ``;`` with no
quoting, missing fields are NULL and extra ones are ignored, string fields
keep their text with ``\\N`` meaning NULL, and an int field keeps the integer
part of ``[+-]digits[.digits]`` when it fits 32 bits, NULL otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.schema import INT_COLUMNS, PANEL_COLUMNS

NULL_TEXT = "\\N"
INT_TEXT = r"^[+-]?[0-9]++(?:\.[0-9]++)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line="line") -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(_col(line), "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def split_fields(line) -> Column:
    """All ``;``-separated fields of a cleaned line, empty ones included."""
    return F.split(_col(line), ";", -1)


def string_field(text: Column) -> Column:
    """A string field: its text, except ``\\N`` which means NULL."""
    return F.when(text != F.lit(NULL_TEXT), text)


def int_field(text: Column) -> Column:
    """An int field: the integer part of a plain decimal, within 32 bits.

    A match alone costs a fraction of extracting its group.  ``try_cast`` turns
    out-of-range digits into NULL.
    """
    return F.when(text.rlike(INT_TEXT), F.substring_index(text, ".", 1).try_cast("int"))


def decode_fields(fields: Column) -> list[Column]:
    """The 17 panel columns from an array of fields, by position."""
    out = []
    for i, name in enumerate(PANEL_COLUMNS):
        raw = F.get(fields, i)
        value = int_field(raw) if name in INT_COLUMNS else string_field(raw)
        out.append(value.alias(name))
    return out


def with_line_parts(lines: DataFrame, line="line") -> DataFrame:
    """Add ``_clean`` (the cleaned text) and ``_fields`` (its fields), computed once.

    The parts come out of a one-row ``inline`` generator.  A filter on a
    value derived from the fields then stays above the generator, instead
    of Catalyst pushing it below the projection and inlining the cleaning
    and splitting into every field the predicate reads.
    """
    clean = clean_line(line)
    parts = F.struct(clean.alias("_clean"), split_fields(clean).alias("_fields"))
    return lines.select("*", F.inline(F.array(parts)))


def decode_lines(lines: DataFrame, line="line", keep=()) -> DataFrame:
    """Typed panel rows from raw lines, one row per line, nothing dropped."""
    parts = with_line_parts(lines, line)
    return parts.select(*keep, *decode_fields(F.col("_fields")))


def release_stamp(file_name="file_name") -> Column:
    """Release of an extract file: the text after the last ``_``, before ``.csv``."""
    base = F.regexp_replace(_col(file_name), r"\.csv$", "")
    return F.substring_index(base, "_", -1)
