SELECT file_id, line_no, allele_no, h.start AS locus_start, h."end" AS locus_end,
    chrom, a.start, a."end", variation_name
FROM normalize_alleles AS a JOIN hgmd_import AS h USING (release, chrom)
WHERE greatest(a.start, h.start + 1) <= least(a."end", h."end")
