"""Configuration options for the annotation jobs."""

from dataclasses import dataclass

from locusflow.functions.contigs import (
    SWAPPED_PAR,
    MAIN_CONTIG_PATTERN,
    PUBLISHED_PAR,
    ParRanges,
)

DEFAULT_FLANK = 5000
MATE_MODES = ("true", "false", "auto")


@dataclass(frozen=True)
class AnnotationOptions:
    """Options shared by small-variant and structural-variant annotation.

    Attributes:
        contig_pattern: Only records whose contig fully matches this Java regular expression
            are annotated.
        flank: Maximum distance from a transcript for a variant to count as upstream or downstream.
        compat: Follow two conventions of existing variant databases, so that new rows are
            consistent with old ones: the pseudo-autosomal ranges of the two releases are swapped,
            and a breakend's ``bin2`` is computed from its own next base rather than its target.
    """

    contig_pattern: str = MAIN_CONTIG_PATTERN
    flank: int = DEFAULT_FLANK
    compat: bool = False

    def __post_init__(self) -> None:
        if self.flank < 0:
            raise ValueError("flank must not be negative")

    @property
    def par(self) -> ParRanges:
        """The pseudo-autosomal ranges used to determine where males are hemizygous."""
        return SWAPPED_PAR if self.compat else PUBLISHED_PAR


@dataclass(frozen=True)
class SvOptions(AnnotationOptions):
    """Additional options for structural variants.

    Attributes:
        skip_filters: Records with any of these FILTER values are skipped.
        mate_mode: Whether to add a mate record for each breakend: ``true``, ``false``, or
            ``auto`` to add them for callers that are known to emit only one side.
        min_overlap: Minimum reciprocal overlap for two intervals to count as the same event.
        breakend_radius: Positional uncertainty of a breakend or insertion site; two calls match
            within twice this distance. ``None`` disables merging of these calls.
        default_label: Fallback label for files from unrecognised callers.
        sequential_ids: Number UUIDs from 0 in each set instead of making them unique across sets.
    """

    skip_filters: tuple[str, ...] = ("LowQual",)
    mate_mode: str = "auto"
    min_overlap: float = 0.75
    breakend_radius: int | None = 50
    default_label: str | None = None
    sequential_ids: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.mate_mode not in MATE_MODES:
            raise ValueError(
                f"unknown mate mode {self.mate_mode!r}; expected one of {MATE_MODES}"
            )
        if not 0 < self.min_overlap <= 1:
            raise ValueError("min_overlap must be above 0 and at most 1")
        if self.breakend_radius is not None and self.breakend_radius < 0:
            raise ValueError("breakend_radius must not be negative")
