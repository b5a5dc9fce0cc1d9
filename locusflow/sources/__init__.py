"""Readers for the input tables and their source VCF, PED, FASTA and TSV files."""
