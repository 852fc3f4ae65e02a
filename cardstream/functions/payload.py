"""Decoding a JSON transaction payload into typed columns, JVM-side.

The payload is parsed once with ``from_json`` into a struct whose seven fields are VARIANT.
That keeps, per key, three facts a typed schema would lose:

* whether the key is present (a missing key is SQL NULL, a JSON ``null`` a variant null);
* the JSON kind of the value (integer, decimal, double, string, ...), so a quoted number is
  told apart from a number;
* the exact written decimal of a number such as ``99999999.995``.

Bare ``NaN`` and ``Infinity`` are accepted as numbers; single-quoted text is not JSON.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardstream.schema import MESSAGE_FIELDS

# The payload is parsed as the first element of an array whose second element is an end mark.
# Text after the object, a second object or a stray bracket then shifts or hides the mark.
_END = "#end"

_ELEMENTS_DDL = f"array<struct<{', '.join(f'{name}: VARIANT' for name in MESSAGE_FIELDS)}, `{_END}`: STRING>>"

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# A JSON number and nothing else.
_NUMBER_TEXT = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def end_mark(value: Column) -> Column:
    """A text that depends on the whole payload, so that no payload can hold its own end mark."""
    return F.xxhash64(value).cast("string")


def parse_elements(value: Column, mark: Column) -> Column:
    """Payload bytes and their end mark, parsed together as an array of two structs."""
    text = F.concat(F.lit("["), value.cast("string"), F.lit(f',{{"{_END}":"'), mark, F.lit('"}]'))
    return F.from_json(text, _ELEMENTS_DDL, JSON_OPTIONS)


def payload_object(value: Column, elements: Column, mark: Column) -> Column:
    """Struct of seven VARIANT fields when the bytes are UTF-8 JSON holding one object, else null."""
    whole = (F.size(elements) == 2) & (F.get(elements, F.lit(1))[_END] == mark)
    return F.when(whole & F.is_valid_utf8(value.cast("string")), F.get(elements, F.lit(0)))


def missing_keys(value: Column, fields: dict[str, Column]) -> Column:
    """Which of the fields' names the payload object lacks as keys, in order.

    A field is also null when its value has no VARIANT form, such as an object that repeats a key. The
    object's own keys are read only for payloads with a null field.
    """
    keys = F.map_keys(F.from_json(value.cast("string"), "map<string, string>", JSON_OPTIONS))
    absent = F.array_except(F.array(*map(F.lit, fields)), keys)
    complete = F.lit(True)
    for v in fields.values():
        complete &= v.isNotNull()
    return F.when(complete, F.array().cast("array<string>")).otherwise(absent)


def json_kind(v: Column) -> Column:
    """Spark's name for the JSON kind of a variant value, e.g. BIGINT, DECIMAL(5,2), STRING."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def json_int32(v: Column) -> Column:
    """BIGINT value of a JSON integer within 32-bit signed range, else null."""
    kind = json_kind(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    return F.when(
        kind.isin(*_INTEGER_KINDS) & as_long.between(INT32_MIN, INT32_MAX), as_long
    )


def is_json_number(v: Column) -> Column:
    """The value is a JSON number (integer, decimal, double, NaN or Infinity), not text."""
    kind = json_kind(v)
    return F.coalesce(
        kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.lit(False)
    )


def json_double(v: Column) -> Column:
    """DOUBLE value of a JSON number, NaN and infinities kept; null for any other kind."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def json_decimal(v: Column, written: Column) -> Column:
    """DECIMAL(38,2) of a finite JSON number, rounded once and half away from zero.

    Null when it does not fit. A number in exponent form or of more than 38 digits is held as a double,
    so its value is taken from ``written``, which is evaluated only for such numbers of usual size.
    """
    kind = json_kind(v)
    size = F.abs(F.try_variant_get(v, "$", "double"))
    from_double = F.when(size < 0.001, F.lit(0).cast("decimal(38,2)")).when(size < 1e9, written)
    return F.when(
        kind.isin(*_INTEGER_KINDS) | kind.startswith("DECIMAL"), F.try_variant_get(v, "$", "decimal(38,2)")
    ).when(kind.isin("DOUBLE", "FLOAT"), from_double)


def written_decimal(value: Column, name: str) -> Column:
    """DECIMAL(38,2) of the number that the payload's text gives for a key, rounded once."""
    return F.from_json(value.cast("string"), f"struct<{name}: decimal(38,2)>", JSON_OPTIONS)[name]


def json_string(v: Column) -> Column:
    """Text of a JSON string, escapes resolved and kept exactly; null for any other kind."""
    return F.when(json_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def unquoted_number(v: Column) -> Column:
    """The number that a JSON string holds when it holds exactly one; any other value as it is."""
    text = json_string(v)
    return F.when(text.rlike(_NUMBER_TEXT), F.try_parse_json(text)).otherwise(v)
