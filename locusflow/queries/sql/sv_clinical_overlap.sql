WITH entries AS (
    SELECT release, chrom, start AS lo, "end" AS hi, true AS in_clinvar FROM clinvar_import
    UNION ALL SELECT release, chrom, start + 1, "end", false FROM hgmd_import
)
SELECT file_id, line_no, allele_no, chromosome, start, "end", sv_type,
    count(*) FILTER (in_clinvar) AS n_clinvar, count(*) FILTER (NOT in_clinvar) AS n_hgmd
FROM svs LEFT JOIN entries ON entries.release = svs.release AND chrom = chromosome
    AND lo BETWEEN start AND "end" AND hi BETWEEN start AND "end"
WHERE sv_type IN ('DEL', 'DUP', 'CNV') GROUP BY ALL
