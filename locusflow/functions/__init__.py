"""Row-level Spark SQL expression builders.

Each function takes SQL expression strings (usually column names) and returns a new one for use in
``selectExpr``, ``where`` or ``expr``. The expressions use only Spark's built-in functions, so they
run in the JVM, and none of them throws on malformed input when ANSI mode is enabled.
"""
