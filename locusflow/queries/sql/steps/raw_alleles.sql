-- Each ALT of the small-variant and population records that is spelt in bases.
SELECT * EXCLUDE (alt), upper(alt) AS raw_alt
FROM (
    SELECT file_id, line_no, kind, set_id, case_id, file_rank, release, chrom AS spelling,
        bare AS chrom, pos, upper(ref_allele) AS raw_ref,
        unnest(string_split(alt_alleles, ',')) AS alt,
        generate_subscripts(string_split(alt_alleles, ','), 1)::INT AS allele_no
    FROM records WHERE kind NOT IN ('sv', 'coverage')
)
WHERE regexp_full_match(alt, '[ACGTNacgtn]+')
