"""JSON payload parsing as Spark column expressions.

Payloads arrive as text with loose typing: numbers may be sent as strings,
integers as fractions, and junk in any field. These helpers parse once per row
on the JVM and apply explicit, engine-independent casting rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide import preset

# A decimal literal: optional minus, digits, optional fraction.
DECIMAL_LITERAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A UUID in 8-4-4-4-12 hex digits, any case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# How ``json_tuple`` writes very large and very small JSON numbers.
EXPONENT_NUMBER = r"^-?[0-9]+(\.[0-9]+)?E-?[0-9]+\z"


def decimal_text_to_double(text: Column) -> Column:
    """Text holding a decimal literal -> double; anything else -> NULL."""
    return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))


def number_text(text: Column, document: Column) -> Column:
    """A field read by ``json_tuple`` with numbers in plain digits.

    ``json_tuple`` writes 10000000.0 as 1.0E7. A string with such a text is no
    decimal literal and stays as it is: strings stand in quotes in the document.
    """
    exponent = text.contains("E") & text.rlike(EXPONENT_NUMBER)
    return F.when(exponent & ~document.contains(F.concat(F.lit('"'), text, F.lit('"'))), F.format_string("%.20f", text.try_cast("double"))).otherwise(text)


def decimal_text_to_int(text: Column) -> Column:
    """Text holding a decimal literal -> int truncated toward zero (the digits
    before the point). Values outside the int range, and any other text, give
    NULL."""
    return F.when(text.rlike(DECIMAL_LITERAL), F.substring_index(text, ".", 1).try_cast("int"))


def typed_attributes(parsed: Column) -> list[Column]:
    """The 21 snapshot attributes with their types, from an all-text struct
    column (select the parsed struct as its own column first, so the parse
    runs once per row rather than once per field)."""
    out = []
    for name in preset.FLAT_ATTRIBUTE_ORDER:
        raw = parsed.getField(name)
        if name in preset.TEXT_ATTRIBUTES:
            out.append(raw.alias(name))
        elif name in preset.INT_ATTRIBUTES:
            out.append(decimal_text_to_int(raw).alias(name))
        else:
            out.append(decimal_text_to_double(raw).alias(name))
    return out


_MARKER = "end of the only value"


def is_single_json_value(text: Column, variant: Column) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing after it.

    ``try_parse_json`` tolerates trailing tokens, so the text is also read as
    the first element of an array whose second and last one is a marker, and
    its last visible character must close the value it parsed to.
    """
    trimmed = F.rtrim(F.regexp_replace(text, r"[\s]+$", ""))
    last = F.substring(trimmed, -1, 1)
    kind = F.schema_of_variant(variant)
    closes = (
        F.when(kind.startswith("OBJECT"), last == F.lit("}"))
        .when(kind.startswith("ARRAY"), last == F.lit("]"))
        .when(kind == F.lit("STRING"), last == F.lit('"'))
        .otherwise(last.rlike(r"[0-9a-zA-Z]"))
    )
    marked = F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]'))
    one = (F.json_array_length(marked) == 2) & (F.get_json_object(marked, "$[1]") == _MARKER)
    return variant.isNotNull() & F.coalesce(one, F.lit(False)) & F.coalesce(closes, F.lit(False))


def field_kind(variant: Column, field: str) -> Column:
    """Kind of one top-level field of a parsed object (NULL when absent)."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))


def field_text(variant: Column, field: str) -> Column:
    """A top-level field as text: strings unquoted, numbers in JSON form."""
    return F.try_variant_get(variant, f"$.{field}", "string")


def string_field(variant: Column, field: str) -> Column:
    """A field's value when it is a JSON string, else NULL."""
    return F.when(field_kind(variant, field) == F.lit("STRING"), field_text(variant, field))
