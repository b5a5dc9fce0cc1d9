"""Cell formatting and parsing for the TSV files loaded into a variant database.

Null is a dot, booleans are ``TRUE`` and ``FALSE``, lists are PostgreSQL array literals, and double
quotes in JSON are tripled.
"""

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, BooleanType, DataType

from locusflow.functions.text import quote

TRIPLE_QUOTE = '"""'


def format_cell(value: str, data_type: DataType) -> str:
    """Format a typed value as a TSV cell. Never returns null."""
    if isinstance(data_type, BooleanType):
        formatted = f"CASE WHEN {value} THEN 'TRUE' WHEN NOT {value} THEN 'FALSE' END"
    elif isinstance(data_type, ArrayType):
        formatted = f"""if(size({value}) = 0, '{{}}', concat('{{"', array_join({value}, '","'), '"}}'))"""
    else:
        formatted = f"CAST({value} AS STRING)"
    return f"coalesce({formatted}, '.')"


def join_with_tabs(cells: Iterable[str]) -> str:
    """Join cells into a full or partial TSV line. The cells must not be null."""
    return rf"concat_ws('\t', {', '.join(cells)})"


def parse_list_cell(cell: str) -> str:
    """Parse a ``{"a","b"}`` cell into an array, preserving commas inside items."""
    return f"""if({cell} = '{{}}', array(), split(substring({cell}, 3, length({cell}) - 4), '","'))"""


def format_json_cell(value: str) -> str:
    """Serialise a struct or map to a JSON cell, omitting null fields."""
    return f"""replace(to_json({value}, map('ignoreNullFields', 'true')), '"', '{TRIPLE_QUOTE}')"""


def parse_json_cell(cell: str, schema: str) -> str:
    """Parse a JSON cell using a DDL schema."""
    return f"""from_json(replace({cell}, '{TRIPLE_QUOTE}', '"'), {quote(schema)})"""
