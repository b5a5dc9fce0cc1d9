"""The collection of input tables used by the plans."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from locusflow.functions.contigs import check_release
from locusflow.functions.text import quote
from locusflow.runtime.frames import create_local_dataframe
from locusflow.sources.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read an input table from a Parquet file or folder."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


class Inputs:
    """Provides the tables in ``INPUT_SCHEMAS`` by name, e.g. ``inputs["sv_records"]``.

    Tables are loaded lazily, so only those that a job reads need to exist.
    ``input_files`` is the source of truth: records from files not listed there are ignored.
    """

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(load_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Inputs:
        """Create inputs from tables stored at ``<folder>/<name>.parquet``."""
        return cls(
            spark, lambda name: read_table(spark, name, f"{folder}/{name}.parquet")
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, **tables: DataFrame) -> Inputs:
        """Create inputs from the given DataFrames. All other tables are empty."""
        empty_inputs = cls(
            spark, lambda name: create_local_dataframe(spark, [], INPUT_SCHEMAS[name])
        )
        return empty_inputs.replacing(**tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the given tables replaced."""
        if unknown := sorted(set(tables) - set(INPUT_SCHEMAS)):
            raise ValueError(f"unknown input tables: {unknown}")
        return Inputs(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def of_files(self, condition: str) -> Inputs:
        """Return a copy with ``input_files`` filtered by a SQL condition."""
        return self.replacing(input_files=self["input_files"].filter(condition))

    def of_release(self, release: str) -> Inputs:
        """Return a copy that excludes the files and rows of other genome releases."""
        condition = f"genome_release = {quote(check_release(release))} OR genome_release IS NULL"

        def load_table(name: str) -> DataFrame:
            table = self[name]
            return (
                table.filter(condition) if "genome_release" in table.columns else table
            )

        return Inputs(self.spark, load_table)
