"""SQL literals, missing-value handling and strict number parsing."""

from collections.abc import Iterable, Mapping

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def quote(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> str:
    """Build a SQL array literal from Python strings."""
    return f"CAST(array({', '.join(map(quote, values))}) AS ARRAY<STRING>)"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` equals one of ``values``."""
    literals = ", ".join(map(quote, values))
    return f"({text} IN ({literals}))" if literals else "false"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the first label whose condition is true, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {quote(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quote(otherwise)} END"
    )


def let(body: str, **bindings: str) -> str:
    """Evaluate ``body`` with named bindings, each computed once and visible to later bindings.

    Unlike helper columns, bindings are computed only for rows that evaluate the expression.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def is_full_match(text: str, pattern: str) -> str:
    """Check whether a Java regular expression matches all of ``text``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {quote(anchored)})"


def is_missing(text: str) -> str:
    """Check whether a value is null, empty or the VCF missing value ``.``. Never returns null."""
    return f"coalesce({text} IN ('', '.'), true)"


def null_if_missing(text: str) -> str:
    """Replace a missing value with null."""
    return f"if({is_missing(text)}, NULL, {text})"


def split_or_empty(text: str, separator: str) -> str:
    """Split a value on a separator, or return an empty array if the value is missing."""
    return f"if({is_missing(text)}, array(), split({text}, {quote(separator)}))"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    # try_cast alone would accept padded text, and builds an exception for every missing value.
    return f"try_cast(get(regexp_extract_all({text}, {quote(pattern)}, 0), 0) AS {sql_type})"


def to_int(text: str) -> str:
    """Parse ``text`` as a 32-bit integer; null if invalid."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "INT")


def to_long(text: str) -> str:
    """Parse ``text`` as a 64-bit integer; null if invalid."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "BIGINT")


def to_double(text: str) -> str:
    """Parse ``text`` as a double; null if invalid or not finite."""
    number = _cast_if_matches(text, _DECIMAL_PATTERN, "DOUBLE")
    return f"get(array_remove(array_remove(array({number}), double('inf')), double('-inf')), 0)"


def floor_div(number: str, divisor: int) -> str:
    """Divide integers, rounding towards negative infinity."""
    return f"((({number}) - pmod({number}, {divisor})) DIV {divisor})"
