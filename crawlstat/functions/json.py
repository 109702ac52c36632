"""Typed access to JSON documents stored as text.

Crawl documents arrive as JSON text. Each document is parsed once into a
VARIANT (``doc``) and values are read from it by path. Three access modes
exist, because the report metrics depend on them:

* ``number`` / ``integral`` / ``string`` / ``boolean`` are strict: a value is
  returned only when the JSON value has that type (``"12"`` is not a number,
  ``true`` is not 1). Anything else, including JSON null and unparsable
  documents, gives SQL null.
* ``lax_string`` coerces any JSON scalar to its text.
* ``exists`` tells whether a key is present, even when its value is null.

Paths use JSONPath as Spark's ``variant_get`` accepts it; keys holding dots or
hyphens are written in brackets, e.g. ``$['_cpu.v8.compile']``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names of the JSON number types produced by parse_json.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """Parse JSON text into a VARIANT; invalid or null text gives SQL null."""
    return F.try_parse_json(_col(text))


def is_valid(text) -> Column:
    """True for valid JSON text, repeated keys included, which a VARIANT does not take."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), "array<string>", strict)
    return F.coalesce(F.size(wrapped) == 1, F.lit(False))


def value(doc, path: str = "$") -> Column:
    """The raw VARIANT at ``path`` (SQL null when the path is absent)."""
    return F.try_variant_get(_col(doc), path, "variant")


def json_type(doc, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``BIGINT``, ``STRING``, ``OBJECT<...>``, ``VOID`` for JSON null)."""
    return F.schema_of_variant(value(doc, path))


def is_number_type(type_name: Column) -> Column:
    return type_name.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | type_name.startswith("DECIMAL")


def number(doc, path: str = "$") -> Column:
    """The value as a double when it is a JSON number, else null."""
    v = value(doc, path)
    return F.when(is_number_type(F.schema_of_variant(v)), F.try_variant_get(v, "$", "double"))


def integral(doc, path: str = "$") -> Column:
    """The value as a long when it is a JSON number with no fractional part, else null."""
    d = number(doc, path)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def string(doc, path: str = "$") -> Column:
    """The value when it is a JSON string, else null."""
    v = value(doc, path)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def boolean(doc, path: str = "$") -> Column:
    """The value when it is a JSON boolean, else null."""
    v = value(doc, path)
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def lax_string(doc, path: str = "$") -> Column:
    """Text of a JSON scalar (numbers and booleans as their text); objects and arrays give null."""
    v = value(doc, path)
    t = F.schema_of_variant(v)
    return F.when(~(t.startswith("OBJECT") | t.startswith("ARRAY")), F.try_variant_get(v, "$", "string"))


# A cast alone would also read "1d", "NaN" or "Infinity".
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_or_numeric_text(doc, path: str = "$") -> Column:
    """A JSON number, or JSON text that reads as a number; else null."""
    v = value(doc, path)
    t = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(is_number_type(t), F.try_variant_get(v, "$", "double"))
        .when((t == "STRING") & text.rlike(_DECIMAL), text.try_cast("double"))
    )


def exists(doc, path: str) -> Column:
    """True when the key at ``path`` is present, whatever its value (JSON null included)."""
    return value(doc, path).isNotNull()


def is_present(doc, path: str = "$") -> Column:
    """True when the value is present and not JSON null."""
    v = value(doc, path)
    return v.isNotNull() & ~F.is_variant_null(v)


def is_nonempty_document(text, doc) -> Column:
    """A document that parsed, is not JSON null and is not the empty object ``{}``."""
    return (
        _col(doc).isNotNull()
        & ~F.is_variant_null(_col(doc))
        & ~F.regexp_like(_col(text), F.lit(r"^\s*\{\s*\}\s*$"))
    )


def to_text(text) -> Column:
    """Canonical JSON text of a JSON document; SQL null or invalid JSON gives the text ``null``."""
    return F.coalesce(F.to_json(parse(text)), F.lit("null"))
