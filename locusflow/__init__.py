"""Annotation of small and structural genomic variants at cohort scale, on Apache Spark."""

__version__ = "1.0.0"
