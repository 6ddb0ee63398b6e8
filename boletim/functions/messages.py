"""JSON payloads of topic messages.

Encoding uses ``to_json(struct(...))``: compact, keys in column order, NULL
fields left out, doubles in their shortest form.  Decoding parses the text
into a VARIANT once and reads each field only when its JSON type is the
schema type, so ``"12"`` never becomes the int 12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OBJECT_START = r"^[ \t\r\n]*\{"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_json_value(*columns: Column) -> Column:
    """One compact JSON object of the given columns, NULL fields left out."""
    return F.to_json(F.struct(*columns))


def payload_text(value="value") -> Column:
    """Message bytes as text, invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_object(value="value") -> Column:
    """The payload as a VARIANT when it is one complete JSON object in UTF-8.

    The parser stops after the first object.  Text behind it breaks the JSON that results when
    the payload is put into an array and into a field, so both have to parse as well.
    """
    text = _col(value).cast("string")
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    whole = in_array.isNotNull() & in_field.isNotNull()
    return F.when(
        F.is_valid_utf8(text) & text.rlike(JSON_OBJECT_START) & whole, F.try_parse_json(text)
    )


def parse_once(value="value") -> Column:
    """The parsed payload out of a one-row generator, for use as a column of its own.

    Fields read from it then share one parse instead of each repeating it.
    """
    return F.explode(F.array(parse_object(value)))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def json_type(obj: Column, name: str) -> Column:
    """Type name of a field of a parsed object (BIGINT, DOUBLE, STRING, ...)."""
    return F.schema_of_variant(F.try_variant_get(obj, _path(name), "variant"))


def typed_field(obj: Column, name: str, kind: str) -> Column:
    """A field of a parsed object, NULL when absent or of another JSON type.

    ``kind`` is ``int`` (JSON integer within 32 bits), ``double`` (any JSON
    number) or ``string`` (JSON string).
    """
    t = json_type(obj, name)
    if kind == "int":
        ok = t == "BIGINT"
    elif kind == "double":
        ok = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
    elif kind == "string":
        ok = t == "STRING"
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return F.when(ok, F.try_variant_get(obj, _path(name), kind))


def field_type_ok(obj: Column, name: str, kind: str, value="value") -> Column:
    """False when a present, non-null field has another JSON type than ``kind``.

    An integer too long for 64 bits is parsed as a decimal or double; the payload ``value`` itself
    then tells whether it was written as an integer.
    """
    t = json_type(obj, name)
    present = t.isNotNull() & (t != "VOID")
    number = (t == "DOUBLE") | t.startswith("DECIMAL")
    if kind == "int":
        written = F.get_json_object(_col(value).cast("string"), _path(name))
        good = F.when(number, F.coalesce(written.rlike("^-?[0-9]+$"), F.lit(False))).otherwise(t == "BIGINT")
    elif kind == "double":
        good = (t == "BIGINT") | number
    else:
        good = t == "STRING"
    return ~present | good
