"""Predefined queries over a folder of input tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. All tables, exports and reports are
written to scratch space; use ``locusflow.jobs`` or ``locusflow.plans`` for persistent output.

The queries use the conventions of existing variant databases (see ``AnnotationOptions.compat``)
and sequential SV IDs. The ``sql`` folder has plain DuckDB SQL equivalents for many of them.
"""

from locusflow.options import AnnotationOptions, SvOptions

OPTIONS = AnnotationOptions(compat=True)
SV_OPTIONS = SvOptions(compat=True, sequential_ids=True)
REGION = "6:1,200,000-182,500,000"
# Splits the input files into an earlier and a later batch.
RECEIVED_BEFORE_CUTOFF = "received_at < TIMESTAMP '2024-07-01 00:00:00Z'"
