"""Reading one field out of JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# JSON as the standard has it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def json_text_fields(document: Column | str, keys: Sequence[str]) -> Column:
    """Values of several top-level ``keys`` of a JSON object, as a struct of texts read in one pass.

    Each value is as :func:`json_text_field` gives it; the struct is null where
    the document is null or not valid.
    """
    for key in keys:
        if not key or any(ch in key for ch in ".[]'\"$*`"):
            raise ValueError(f"json_text_fields reads plain top-level keys, got {key!r}")
    # Spark writes fractions and exponents anew (1.50 as 1.5), so the few such numbers are read as texts.
    document, names = _as_column(document), "|".join(keys)
    is_rewritten = F.rlike(document, F.lit(rf'"(?:{names})"\s*:\s*(?:-|[0-9]+[.eE])'))
    quoted = F.regexp_replace(document, rf'(?<!\\)"({names})"(\s*:\s*)({_NUMBER})(?=\s*[,}}])', r'"$1"$2"$3"')
    document = F.when(is_rewritten, quoted).otherwise(document)
    # Read as the first of two elements of an array, the document must be valid to its last character.
    fields = ", ".join(f"`{key}`:string" for key in keys)
    elements = F.from_json(F.concat(F.lit("["), document, F.lit(",{}]")), f"array<struct<{fields}>>", _STRICT)
    # As an argument the parsed array can be used twice; written twice, Spark would parse each text twice.
    return F.get(F.transform(F.array(elements), lambda e: F.when(F.size(e) == 2, F.get(e, F.lit(0)))), F.lit(0))


def json_text_field(document: Column | str, key: str) -> Column:
    """Value of the top-level ``key`` of a JSON object, as text.

    Numbers come back as written and strings without quotes. Null when
    the text is null or not valid JSON, when the key is missing (keys are
    case-sensitive, nested objects are not searched) or when its value is JSON
    null. White space and line breaks inside the document do not matter.
    """
    return json_text_fields(document, [key])[key]
