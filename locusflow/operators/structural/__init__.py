"""Operators for structural variants (SVs).

An SV has ``chrom``, ``start`` and ``end``, plus a second locus in ``chromosome2`` and ``pos2``.
The second locus is the mate position for a breakend, and the SV's own end for all other types.
"""
