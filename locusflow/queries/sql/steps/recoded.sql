-- Each sample's cell once per ALT of its record, with the genotype restated for that ALT.
SELECT *, if(
    contains(cell['GT'], '|'), array_to_string(pieces, '|'), array_to_string(list_sort(pieces), '/')
) AS gt
FROM (
    SELECT *, [
        if(regexp_full_match(piece, '[0-9]+'), if(TRY_CAST(piece AS INT) = allele_no, '1', '0'),
            '.')
        FOR piece IN regexp_split_to_array(coalesce(cell['GT'], '.'), '[/|]')
    ] AS pieces
    FROM sample_cells JOIN (
        SELECT file_id, line_no, set_id,
            generate_subscripts(string_split(alt_alleles, ','), 1)::INT AS allele_no
        FROM records WHERE kind IN ('small_variants', 'sv')
    ) USING (file_id, line_no)
)
