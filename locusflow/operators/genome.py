"""Store the genome as a table of fixed-width tiles so that sequence lookups are equi-joins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from locusflow.functions.contigs import normalize_contig
from locusflow.functions.sequence import subsequence, upper_bases
from locusflow.functions.text import floor_div
from locusflow.operators.keyed import CONTIG
from locusflow.runtime.frames import derive, summarize
from locusflow.runtime.scratch import materialize

DEFAULT_TILE_WIDTH = 1000
# Marks an unsequenced position. This is distinct from N, which is an unknown base:
# an allele can be anchored on an N, but not on a gap.
GAP = "-"


@dataclass(frozen=True)
class Genome:
    """Genome tiles: ``release``, ``chrom``, 0-based ``tile_no`` and exactly ``width`` ``bases``."""

    tiles: DataFrame
    width: int = DEFAULT_TILE_WIDTH

    @classmethod
    def from_lines(
        cls, genome_lines: DataFrame, width: int = DEFAULT_TILE_WIDTH
    ) -> Genome:
        """Assemble upper-case tiles from FASTA lines of any width, in any order."""
        if width < 1:
            raise ValueError("the tile width must be positive")
        lines = genome_lines.filter("bases != ''").selectExpr(
            "genome_release AS release",
            f"{normalize_contig('chrom')} AS chrom",
            "start_pos",
            "bases",
        )
        pieces = _split_at_tile_boundaries(
            lines, "start_pos", "start_pos + length(bases) - 1", width
        )
        piece_bases = subsequence(
            "bases", "int(piece_start - start_pos + 1)", "piece_length"
        )
        tiles = summarize(
            pieces,
            ["tile_no", *CONTIG],
            pieces=(
                f"sort_array(collect_list(struct(piece_offset AS at, {upper_bases(piece_bases)} AS text)))"
            ),
        )
        concatenated = "array_join(pieces.text, '')"
        padded = f"""aggregate(pieces, '',
            (tile, piece) -> concat(rpad(tile, piece.at, '{GAP}'), piece.text),
            tile -> rpad(tile, {width}, '{GAP}'))"""
        bases = f"if(octet_length({concatenated}) = {width}, {concatenated}, {padded})"
        return cls(tiles.selectExpr(*CONTIG, "tile_no", f"{bases} AS bases"), width)

    def materialized(self) -> Genome:
        """Return a copy with materialized tiles, for plans with repeated sequence lookups."""
        return Genome(materialize(self.tiles, "genome"), self.width)

    def as_table(self) -> DataFrame:
        """Return the tiles with gaps replaced by N and sequenced bases counted in ``n_present``.

        For tiles with gaps, ``with_gaps`` preserves the original sequence and its gap markers.
        """
        return derive(
            self.tiles,
            bases=f"replace(bases, '{GAP}', 'N')",
            n_present=f"length(replace(bases, '{GAP}', ''))",
            with_gaps=f"if(contains(bases, '{GAP}'), bases, NULL)",
        )

    @classmethod
    def from_table(cls, table: DataFrame, width: int = DEFAULT_TILE_WIDTH) -> Genome:
        """Rebuild a genome from the output of ``as_table``."""
        return cls(
            table.selectExpr(*CONTIG, "tile_no", "coalesce(with_gaps, bases) AS bases"),
            width,
        )

    def pieces(self, df: DataFrame, start: str, end: str) -> DataFrame:
        """Explode each span into one row per overlapping tile and look up its sequence.

        Adds the position ``piece_start`` and ``piece``, the bases from there to the end of the
        span or tile. Positions missing from the genome are filled with ``GAP``.
        """
        tiled_spans = _split_at_tile_boundaries(df, start, end, self.width)
        joined = tiled_spans.join(self.tiles, ["tile_no", *CONTIG], "left")
        piece_bases = subsequence("bases", "piece_offset + 1", "piece_length")
        piece = f"coalesce({piece_bases}, repeat('{GAP}', piece_length))"
        return derive(joined, piece=piece).drop(
            "tile_no", "bases", "piece_offset", "piece_length"
        )


def _split_at_tile_boundaries(
    df: DataFrame, start: str, end: str, width: int
) -> DataFrame:
    first_tile = floor_div(f"{start} - 1", width)
    last_tile = floor_div(f"{end} - 1", width)
    piece_start = f"greatest({start}, tile_no * {width} + 1)"
    piece_end = f"least({end}, (tile_no + 1) * {width})"
    return derive(
        df.selectExpr("*", f"explode(sequence({first_tile}, {last_tile})) AS tile_no"),
        piece_start=piece_start,
        piece_offset=f"CAST({piece_start} - tile_no * {width} - 1 AS INT)",
        piece_length=f"CAST({piece_end} - {piece_start} + 1 AS INT)",
    )
