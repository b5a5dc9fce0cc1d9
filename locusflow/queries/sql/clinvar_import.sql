SELECT release, chrom, start, arg_max("end", input_order) AS "end",
    reference AS ref, alternative AS alt
FROM clinvar_entries GROUP BY ALL
