-- The records of all VCF files, with their file's particulars and the bare contig name.
SELECT r.*, kind, set_id, case_id, file_rank, genome_release AS release,
    regexp_replace(regexp_replace(chrom, '^chr', ''), '^M$', 'MT') AS bare
FROM (
    SELECT *, ['small_variants'] AS kinds FROM small_variant_records
    UNION ALL BY NAME SELECT *, ['sv'] AS kinds FROM sv_records
    UNION ALL BY NAME SELECT *, ['coverage'] AS kinds FROM coverage_records
    UNION ALL BY NAME
    SELECT *, ['exac', 'thousand_genomes', 'gnomad_exomes', 'gnomad_genomes'] AS kinds
    FROM population_records
) AS r JOIN input_files USING (file_id)
WHERE list_contains(kinds, kind)
