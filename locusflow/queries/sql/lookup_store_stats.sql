SELECT table_name, release, chrom, count(*) AS n_rows,
    (row_number() OVER (PARTITION BY table_name ORDER BY release, chrom))::INT AS row_no
FROM build_lookup_store GROUP BY table_name, release, chrom
