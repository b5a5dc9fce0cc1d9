"""Analyses of an annotated cohort for diagnostic laboratories.

Most functions take a ``cohort`` DataFrame with the schema described in ``locusflow.plans.cohort``.
"""
