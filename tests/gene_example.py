"""A small synthetic gene on the plus strand of contig 1, mirrored on the minus strand of contig 2.

Positions on the plus strand: 5' UTR 11-16, coding 17-40, intron 41-70, coding 71-80, intron 81-110,
coding 111-124 and 3' UTR 125-140. The protein is ``MKAAGCWY LLE STRQ*``, ignoring spaces.
"""

from locusflow.plans.assembly import Assembly
from locusflow.runtime.frames import create_local_dataframe
from locusflow.sources.inputs import Inputs
from locusflow.sources.schemas import INPUT_SCHEMAS
from tests.naive.values import reverse_complement

_INTRON = "GT" + "C" * 26 + "AG"
_EXONS = [
    "GGCACC" + "ATGAAAGCTGCCGGTTGTTGGTAT",
    "CTGTTAGAAT",
    "CTACTCGTCAATAA" + "GGTCCTTGACTAGCTA",
]
SEQUENCE = "C" * 10 + _INTRON.join(_EXONS) + "C" * 10


def mirror_span(start, end):
    """Map a span on contig 1 to its reverse-complement coordinates on contig 2."""
    return len(SEQUENCE) + 1 - end, len(SEQUENCE) + 1 - start


def build_example_assembly(spark):
    lines = [
        ("GRCh37", "1", 1, SEQUENCE),
        ("GRCh37", "2", 1, reverse_complement(SEQUENCE)),
    ]
    exons = []
    for exon in ((11, 40), (71, 80), (111, 140)):
        exons.append(("plus", "GRCh37", "refseq", "1", None, "1", "+", 17, 124, *exon))
        exons.append(
            (
                "minus",
                "GRCh37",
                "refseq",
                "2",
                None,
                "2",
                "-",
                *mirror_span(17, 124),
                *mirror_span(*exon),
            )
        )
    tables = {"genome_lines": lines, "transcript_exons": exons}
    return Assembly(
        Inputs.from_tables(
            spark,
            **{
                name: create_local_dataframe(spark, rows, INPUT_SCHEMAS[name])
                for name, rows in tables.items()
            },
        )
    )
