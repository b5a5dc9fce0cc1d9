-- Each ALT of each SV record, with the target of those that are breakends.
SELECT *,
    regexp_full_match(
        regexp_replace(alt, '[^\[\]]+:[0-9]+', '@'), '[A-Za-z]+(\[@\[|\]@\])|(\[@\[|\]@\])[A-Za-z]+'
    ) AS is_breakend,
    regexp_extract(alt, '[\[\]](.+):([0-9]+)', ['contig', 'pos']) AS target
FROM (
    SELECT *, unnest(string_split(coalesce(alt_alleles, ''), ',')) AS alt,
        generate_subscripts(string_split(coalesce(alt_alleles, ''), ','), 1)::INT AS allele_no
    FROM info_records WHERE kind = 'sv'
)
