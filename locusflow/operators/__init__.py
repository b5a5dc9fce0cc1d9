"""DataFrame-to-DataFrame transformations.

All operators share these column names. ``release`` is the genome release and ``chrom`` is the
unprefixed contig name. ``start`` and ``end`` are 1-based and inclusive. A VCF record is identified
by ``file_id`` and ``line_no``, and each of its ALTs by a 1-based ``allele_no``.
"""
