"""Strict JSON decoding as Spark column expressions.

Every field is read as text first, the way a dynamic JSON object is looked
up by name: a JSON number keeps its text (``42`` gives ``'42'``), a nested
object or array keeps its JSON text, and a string gives its content.  Typed
values are derived from that text, so one bad field never fails the row.

All parsing runs in the JVM (``from_json``); nothing here calls Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"

# Strict syntax: double-quoted names and strings, no comments, no NaN or
# Infinity, no leading zeros, no raw control characters.  A malformed line
# leaves its text in the corrupt-record field instead of failing the job.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def _text_struct(fields: Sequence[str], corrupt: bool) -> T.StructType:
    cols = [T.StructField(f, T.StringType(), True) for f in fields]
    if corrupt:
        cols.append(T.StructField(CORRUPT, T.StringType(), True))
    return T.StructType(cols)


def utf8_text(binary: Column) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.call_function("make_valid_utf8", binary.cast("string"))


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse text that starts with one JSON object; text after it is ignored.

    Returns a struct of the named fields as text plus ``_corrupt``.  The
    struct is null for blank text; ``_corrupt`` is set for anything that is
    not an object (arrays, scalars, ``null``, truncated or single-quoted
    text, a leading byte-order mark).  Repeated names keep their last value.
    """
    return F.from_json(text, _text_struct(fields, corrupt=True), JSON_OPTIONS)


def is_object(parsed: Column) -> Column:
    """True when ``parse_object`` found a well-formed object."""
    return F.coalesce(parsed.isNotNull() & parsed[CORRUPT].isNull(), F.lit(False))


def parse_whole_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse text whose whole content is one JSON object (white space aside).

    Wrapping the text in brackets and reading an array of one struct rejects
    trailing text, a second object, scalars, strings and arrays in a single
    parse.  Only a tail that starts with a bracket of its own could close the
    wrapper early; such a text is also tried as the value of an object, which
    that tail cannot close.  Returns the fields as text, or null.
    """
    opts = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    arr = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(_text_struct(fields, corrupt=False), True), opts)
    wrapped = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _text_struct(["v"], corrupt=True), JSON_OPTIONS)
    whole = F.when(text.rlike(r"\}\s*\]"), is_object(wrapped)).otherwise(True)
    # As the argument of a function, the parsed array is worked out once.
    return F.transform(F.array(arr), lambda a: F.when((F.size(a) == 1) & whole, a.getItem(0))).getItem(0)


def number_text(value: Column, text: Column, field: str) -> Column:
    """``value``, a field read from ``text``, with a number spelled as it stands
    there: ``12.70`` and ``1e5`` are otherwise shortened while parsing.  The field
    may stand in an object inside ``text``, also in one given as a string."""
    spelled = F.regexp_extract_all(text, F.lit(f'"{field}\\\\*"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda s: s.try_cast("double") == value.try_cast("double"))
    shortened = value.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$") & value.rlike(r"[.eE]")
    return F.when(shortened, F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def is_empty_object_text(text: Column) -> Column:
    """True for the text of an empty object such as ``{}`` or ``{ }``."""
    return text.rlike(r"^\s*\{\s*\}\s*$")


def json_long(text: Column) -> Column:
    """A JSON number or numeric text as a 64-bit integer.

    Fractions are truncated toward zero, integers above 2^53 stay exact, and
    anything that is not numeric, or does not fit, gives null."""
    return text.try_cast(T.DecimalType(38, 18)).try_cast(T.LongType())


def time_slot(ts: Column, length: int) -> Column:
    """Which slot of ``length`` a 64-bit time falls into, exact over the whole range."""
    return F.call_function("div", ts, F.lit(length)) - (ts % length < 0).cast("int")


def within(later: Column, earlier: Column, limit: int) -> Column:
    """Whether ``later`` is at most ``limit`` after ``earlier``.  Times too far apart
    for a 64-bit difference are not; neither is anything beside a null."""
    return F.coalesce(F.try_subtract(later, earlier) <= limit, F.lit(False))
