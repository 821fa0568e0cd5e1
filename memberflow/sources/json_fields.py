"""Typed access to fields of JSON text, with strict parsing.

Bodies are parsed once into a VARIANT with ``try_parse_json`` (strict JSON:
no single quotes, no NaN, nothing after the value; anything else is null), and
fields are read from it by path.  Everything stays a JVM expression.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPE_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def parse(body: Column) -> Column:
    """The body as a VARIANT, or null when it is not strict JSON."""
    # The parser stops after the first value; text after it cannot be valid inside both a list and an object.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when(listed.isNotNull(), F.variant_get(held, "$.v", "variant"))


#: A number outside strings, after everything before it that is none (strings are skipped as a whole).
_BEFORE_NUMBER = r'\G([^"0-9\-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9\-]*+)*+)'
_NUMBER = r"(-?[0-9][0-9.eE+\-]*+)"


def parse_numbers_as_text(body: Column) -> Column:
    """The body as a VARIANT whose numbers are strings, written as in the body; null if it has no number.

    Parsing turns ``1.50`` into 1.5, so :func:`text_of` takes the text of numbers from here.
    """
    return F.when(body.rlike(r"[:,\[]\s*-?[0-9]"), parse(F.regexp_replace(body, _BEFORE_NUMBER + _NUMBER, '$1"$2"')))


def type_of(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, BOOLEAN, VOID (JSON null), ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(type_of(v).startswith("OBJECT"), F.lit(False))


def member(v: Column, name: str) -> Column:
    """The member ``name`` of a JSON object as a variant; SQL null when absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def is_array_or_object(field: Column) -> Column:
    t = type_of(field)
    return F.coalesce(t.startswith("ARRAY") | t.startswith("OBJECT"), F.lit(False))


def is_present_non_null(field: Column) -> Column:
    return field.isNotNull() & (type_of(field) != "VOID")


def as_text(field: Column) -> Column:
    """A string value decoded; a number, boolean, array or object as its JSON text; null for null."""
    return F.try_variant_get(field, "$", "string")


def is_number(field: Column) -> Column:
    t = type_of(field)
    return F.coalesce(reduce(or_, (t.startswith(prefix) for prefix in NUMERIC_TYPE_PREFIXES)), F.lit(False))


def text_of(v: Column, numbers: Column, name: str) -> Column:
    """:func:`as_text` of a member, with a number exactly as it was written."""
    return F.when(is_number(member(v, name)), as_text(member(numbers, name))).otherwise(as_text(member(v, name)))


def is_falsy(field: Column) -> Column:
    """Absent, null, false, zero, an empty string, or an empty array or object."""
    t, numeric = type_of(field), is_number(field)
    return (field.isNull() | (t == "VOID")
            | ((t == "BOOLEAN") & (F.try_variant_get(field, "$", "boolean") == F.lit(False)))
            | (numeric & (F.try_variant_get(field, "$", "double") == F.lit(0.0)))
            | ((t == "STRING") & (F.try_variant_get(field, "$", "string") == F.lit("")))
            | (t.startswith("ARRAY") & (F.size(F.try_variant_get(field, "$", "array<variant>")) == 0))
            | ((t == "OBJECT<>") & (F.to_json(field) == F.lit("{}"))))


def array_elements(field: Column) -> Column:
    """Elements of a JSON array as variants; null when the field is not an array."""
    return F.try_variant_get(field, "$", "array<variant>")


def elements_as_text(field: Column, numbers: Column | None = None) -> Column:
    """Elements of a JSON array as text (strings decoded, others as JSON text, nulls kept).

    ``numbers`` is the same array with its numbers as text.
    """
    texts = F.transform(array_elements(field), as_text)
    if numbers is None:
        return texts
    exact = F.zip_with(array_elements(field), array_elements(numbers), lambda x, n: F.when(is_number(x), as_text(n)).otherwise(as_text(x)))
    return F.when(F.exists(array_elements(field), is_number), exact).otherwise(texts)


def has_non_string_element(field: Column) -> Column:
    """True when an array element is neither a string nor null."""
    return F.coalesce(F.exists(array_elements(field), lambda x: ~type_of(x).isin("STRING", "VOID")), F.lit(False))


def iso_date(text: Column) -> Column:
    """A date written exactly yyyy-MM-dd and valid on the calendar, else null."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
