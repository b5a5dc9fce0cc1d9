"""Filter VCF records by genomic region."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from locusflow.functions.info import info_value
from locusflow.functions.text import is_in, to_long
from locusflow.runtime.frames import derive

_REGION = re.compile(r"(\S+):([0-9][0-9,]*)-([0-9][0-9,]*)")


@dataclass(frozen=True)
class Region:
    """A closed interval from ``start`` to ``end`` on a contig. The ``chr`` prefix is optional."""

    contig: str
    start: int
    end: int

    @classmethod
    def parse(cls, text: str) -> Region:
        """Parse ``contig:start-end``, ignoring commas in numbers; raise ``ValueError`` if invalid."""
        match = _REGION.fullmatch(text)
        if match is None:
            raise ValueError(f"malformed region {text!r}; expected contig:start-end")
        start, end = (int(number.replace(",", "")) for number in match.group(2, 3))
        if not 1 <= start <= end:
            raise ValueError(f"malformed region {text!r}; expected 1 <= start <= end")
        return cls(match[1], start, end)

    @property
    def spellings(self) -> list[str]:
        """All aliases that a file may use for the contig."""
        name = self.contig.removeprefix("chr")
        aliases = ("M", "MT") if name in ("M", "MT") else (name,)
        return [prefix + name for name in aliases for prefix in ("", "chr")]


def filter_records_by_region(records: DataFrame, region: Region) -> DataFrame:
    """Return the records that overlap ``region``, with an added ``end`` column.

    The end is taken from INFO ``END``, or from the REF length if ``END`` is missing or before POS.
    The contig and position predicates use stored columns, so Parquet can skip whole row groups.
    """
    candidates = records.filter(
        f"{is_in('chrom', region.spellings)} AND pos <= {region.end}"
    )
    with_info_end = derive(candidates, end=to_long(info_value("info", "END")))
    spans = derive(
        with_info_end, end="if(`end` >= pos, `end`, pos + length(ref_allele) - 1)"
    )
    return spans.filter(f"pos >= {region.start} OR `end` >= {region.start}")
