WITH found AS (
    SELECT release, chrom, start, ref AS reference, alt AS alternative,
        bool_or(table_name = 'clinvar_var') AS listed,
        first(s) FILTER (table_name = 'exac_var' AND release = 'GRCh37') AS e,
        first(s) FILTER (table_name = 'thousand_genomes_var' AND release = 'GRCh37') AS t,
        first(s) FILTER (table_name = 'gnomad_exome_var') AS x,
        first(s) FILTER (table_name = 'gnomad_genome_var') AS g
    FROM build_lookup_store AS s GROUP BY release, chrom, start, ref, alt
)
SELECT file_id, line_no, allele_no, coalesce(listed, false) AS in_clinvar,
    coalesce(e.af, 0) AS exac_frequency,
    coalesce(e.hom, 0) AS exac_homozygous,
    coalesce(e.het, 0) AS exac_heterozygous,
    coalesce(e.hemi, 0) AS exac_hemizygous,
    coalesce(t.af, 0) AS thousand_genomes_frequency,
    coalesce(t.hom, 0) AS thousand_genomes_homozygous,
    coalesce(t.het, 0) AS thousand_genomes_heterozygous,
    coalesce(t.hemi, 0) AS thousand_genomes_hemizygous,
    coalesce(x.af, 0) AS gnomad_exomes_frequency,
    coalesce(x.hom, 0) AS gnomad_exomes_homozygous,
    coalesce(x.het, 0) AS gnomad_exomes_heterozygous,
    coalesce(x.hemi, 0) AS gnomad_exomes_hemizygous,
    coalesce(g.af, 0) AS gnomad_genomes_frequency,
    coalesce(g.hom, 0) AS gnomad_genomes_homozygous,
    coalesce(g.het, 0) AS gnomad_genomes_heterozygous,
    coalesce(g.hemi, 0) AS gnomad_genomes_hemizygous
FROM normalize_alleles LEFT JOIN found USING (release, chrom, start, reference, alternative)
