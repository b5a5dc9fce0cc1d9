SELECT file_id, if(kind LIKE 'gnomad%', kind[:-2], kind) || '_var' AS table_name, release,
    count(*) AS n_alleles,
    count(*) FILTER (too_long) AS n_too_long,
    count(*) FILTER (NOT too_long AND age = 1) AS n_stored,
    count(*) FILTER (NOT too_long AND age > 1) AS n_superseded
FROM (
    SELECT *, greatest(len(reference), len(alternative)) > 1000 AS too_long, row_number() OVER (
        PARTITION BY kind, release, chrom, start, reference, alternative
        ORDER BY file_rank DESC, file_id DESC, line_no DESC, allele_no DESC
    ) AS age
    FROM normalized WHERE kind != 'small_variants'
)
GROUP BY file_id, kind, release
