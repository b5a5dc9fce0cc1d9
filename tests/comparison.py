"""Order-independent row comparison with floating-point tolerance."""

import math
import re
from datetime import datetime

_MEAN_DEPTH = re.compile(r'(?<="""anc""":)([-+0-9.Ee]+)')


def _to_sort_key(value):
    """Convert a value to a list of (type tag, value) pairs so that mixed types can be sorted."""
    if value is None:
        return [(0, 0)]
    if isinstance(value, bool):
        return [(1, value)]
    if isinstance(value, int | float):
        return [(2, value)]
    if isinstance(value, datetime):
        return [(3, value.timestamp())]
    if isinstance(value, list):
        return [(4, repr(value))]
    # Compare mean depths embedded in JSON strings as floats, since their last digits may differ.
    parts = _MEAN_DEPTH.split(value)
    return [(2, float(part)) if i % 2 else (5, part) for i, part in enumerate(parts)]


def _values_match(a, b):
    use_tolerance = a[0] == b[0] == 2 and (
        isinstance(a[1], float) or isinstance(b[1], float)
    )
    return (
        math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-12)
        if use_tolerance
        else a == b
    )


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def assert_frame_equals(df, expected):
    """Assert that a DataFrame has the expected rows, comparing the columns in ``df``."""
    assert_same_rows(collect_dicts(df), expected, df.columns)


def assert_same_rows(actual, expected, columns):
    """Assert that two lists of dicts are equal on the given columns, ignoring row order."""

    def normalize_rows(rows):
        return sorted([_to_sort_key(row[name]) for name in columns] for row in rows)

    for actual_row, expected_row in zip(
        normalize_rows(actual), normalize_rows(expected)
    ):
        if actual_row != expected_row:
            mismatches = {
                name: ([value for _, value in a], [value for _, value in b])
                for name, a, b in zip(columns, actual_row, expected_row)
                if len(a) != len(b) or not all(map(_values_match, a, b))
            }
            assert (
                not mismatches
            ), f"(found, wanted) near {[c[0][1] for c in actual_row[:6]]}: {mismatches}"
    assert len(actual) == len(expected)
