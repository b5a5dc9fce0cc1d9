WITH stated AS (
    SELECT n.*, info_text, info_ints,
        if(n.kind = 'exac' AND alt_alleles NOT LIKE '%,%', 2, 0) AS rather
    FROM normalized AS n JOIN info_records USING (file_id, line_no)
    WHERE n.kind != 'small_variants' AND greatest(len(reference), len(alternative)) <= 1000
    QUALIFY row_number() OVER (
        PARTITION BY n.kind, n.release, n.chrom, start, reference, alternative
        ORDER BY n.file_rank DESC, file_id DESC, line_no DESC, allele_no DESC
    ) = 1
), counted AS (
    SELECT *,
        map(map_keys(info_ints), [
            v[if(rather > 0 AND len(v) > 1, rather, allele_no)] FOR v IN map_values(info_ints)
        ]) AS n,
        coalesce(CASE kind
            WHEN 'exac' THEN n['AC_Hom'] WHEN 'thousand_genomes' THEN n['Hom'] ELSE n['nhomalt']
        END, 0) AS hom,
        coalesce(CASE
            WHEN kind = 'exac' THEN n['AC_Hemi'] WHEN kind = 'thousand_genomes' THEN n['Hemi']
            WHEN map_contains(n, 'nonpar') THEN coalesce(n['AC_male'], n['AC_XY'])
        END, 0) AS hemi
    FROM stated
)
SELECT if(kind LIKE 'gnomad%', kind[:-2], kind) || '_var' AS table_name,
    release, chrom, start, "end", reference AS ref, alternative AS alt,
    coalesce(CASE kind
        WHEN 'exac' THEN n['AC_Het'] WHEN 'thousand_genomes' THEN n['Het']
        ELSE coalesce(n['AC'], 0) - hemi - 2 * hom
    END, 0) AS het,
    hom, hemi,
    coalesce([
        x FOR x IN [TRY_CAST(string_split(info_text['AF'], ',')[allele_no]
            AS DOUBLE)] IF isfinite(x)
    ][1], 0) AS af
FROM counted
