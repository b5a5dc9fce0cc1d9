"""Reference genome and transcript tables, built once and shared across annotation plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusflow.operators.genome import Genome
from locusflow.operators.transcripts import (
    transcript_models,
    with_segments,
    with_spliced_sequence,
)
from locusflow.runtime.filesystem import FileSystem
from locusflow.runtime.parallel import stage
from locusflow.runtime.scratch import materialize, write_and_read
from locusflow.sources.inputs import Inputs


class Assembly:
    """Reference tables built lazily from ``genome_lines`` and ``transcript_exons``."""

    def __init__(self, inputs: Inputs):
        self._inputs = inputs

    @stage
    def genome(self) -> Genome:
        """The tiled reference genome."""
        return Genome.from_lines(self._inputs["genome_lines"]).materialized()

    @stage
    def models(self) -> DataFrame:
        """The ``transcript_models`` for both gene sources."""
        return materialize(
            transcript_models(self._inputs["transcript_exons"]), "models"
        )

    @stage
    def segmented(self) -> DataFrame:
        """Transcripts with their segments, sufficient for locating a variant within them."""
        return materialize(with_segments(self.models), "transcripts")

    @stage
    def transcripts(self) -> DataFrame:
        """Transcripts with their segments and spliced sequence, for predicting coding effects."""
        return materialize(with_segments(self._with_sequence()), "transcripts")

    def _with_sequence(self) -> DataFrame:
        return with_spliced_sequence(self.models, self.genome)


class StoredAssembly(Assembly):
    """An assembly persisted as ``tiles`` and ``transcripts`` tables, reusable across jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        if not FileSystem(spark, folder).exists(f"{folder}/transcripts/_SUCCESS"):
            raise FileNotFoundError(f"there is no prepared assembly at {folder}")
        super().__init__(Inputs.from_tables(spark))
        self.genome = Genome.from_table(spark.read.parquet(f"{folder}/tiles"))
        self._stored = spark.read.parquet(f"{folder}/transcripts")
        self.models = self._stored.drop("spliced")

    @classmethod
    def write(cls, inputs: Inputs, folder: str) -> StoredAssembly:
        """Write the genome tiles and spliced transcripts for ``inputs`` to a new folder."""
        tiles = Genome.from_lines(inputs["genome_lines"]).as_table()
        genome = Genome.from_table(write_and_read(tiles, f"{folder}/tiles"))
        models = transcript_models(inputs["transcript_exons"])
        with_spliced_sequence(models, genome).write.parquet(f"{folder}/transcripts")
        return cls(inputs.spark, folder)

    def _with_sequence(self) -> DataFrame:
        return self._stored
