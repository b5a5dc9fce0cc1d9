"""Brute-force reference implementations of the queries in plain Python, sharing no library code.

They shift alleles one base at a time, classify every affected base, and compare all pairs. Each
function takes ``Tables`` and returns a list of dicts with at least the columns of its query.
"""
