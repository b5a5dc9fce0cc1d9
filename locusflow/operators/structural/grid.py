"""A multi-level grid index for finding candidate SV matches with an equi-join.

An SV is treated as a 2D point given by its two positions. Its ``tolerance`` is the maximum distance
to a matching SV along either axis. Each SV is assigned to one cell, at a grid level chosen from its
tolerance, so a very large variant never shares a cell with the thousands of small ones inside it.
"""

from locusflow.functions.spans import floor_log2


def overlap_tolerance(length: str, min_overlap: float) -> str:
    """Return SQL for a span's position tolerance, given the minimum reciprocal overlap."""
    return f"(({length}) * {(1 - min_overlap) / min_overlap!r}D)"


def _grid_level(tolerance: str) -> str:
    return f"({floor_log2(tolerance)} + 2)"


def grid_cell(pos1: str, pos2: str, tolerance: str) -> str:
    """Return SQL for the grid cell of an SV with the given positions."""
    level = _grid_level(tolerance)
    x, y = (f"shiftright({position}, {level})" for position in (pos1, pos2))
    return f"struct({level} AS mesh, {x} AS x, {y} AS y)"


def candidate_cells(
    pos1_range: tuple[str, str],
    pos2_range: tuple[str, str],
    tolerance: str,
    match_tolerance: tuple[str, str],
) -> str:
    """Return SQL for all cells that may contain a match for the SVs in a bounding box.

    There are usually two to four such cells.

    Args:
        pos1_range: The minimum and maximum first position in the box.
        pos2_range: The minimum and maximum second position in the box.
        tolerance: The maximum tolerance in the box.
        match_tolerance: The minimum and maximum tolerance that a matching SV can have.
    """
    radius = f"(CAST({tolerance} AS BIGINT) + 1)"

    def axis_indices(low: str, high: str) -> str:
        return f"sequence(shiftright({low} - {radius}, mesh), shiftright({high} + {radius}, mesh))"

    levels = f"sequence({_grid_level(f'{match_tolerance[0]} - 1')}, {_grid_level(f'{match_tolerance[1]} + 1')})"
    return f"""flatten(flatten(transform({levels}, mesh -> transform({axis_indices(*pos1_range)},
        x -> transform({axis_indices(*pos2_range)}, y -> struct(mesh AS mesh, x AS x, y AS y))))))"""
