"""Helpers for using SQL expressions with the DataFrame API."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def derive(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input columns."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def derive_once(df: DataFrame, **columns: str) -> DataFrame:
    """Like ``derive``, but evaluate expensive columns only once per row, however they are used.

    Catalyst inlines a projected expression into every filter and join condition that references it,
    and the copies multiply across chained projections. It does not inline through a generator, so
    a single-row generator serves as an optimisation barrier.
    """
    derived = derive(df, **columns)
    passthrough_columns = (
        f"`{name}`" for name in derived.columns if name not in columns
    )
    fields = ", ".join(f"`{name}`" for name in columns)
    return derived.selectExpr(*passthrough_columns, f"inline(array(struct({fields})))")


def summarize(df: DataFrame, key: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``key`` and compute named aggregates."""
    agg_exprs = [expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return df.groupBy(*map(expr, key)).agg(*agg_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in _parse_schema(schema)
        )
    )


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of job parameters, using Arrow to avoid starting a Python worker."""
    struct_type = _parse_schema(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
