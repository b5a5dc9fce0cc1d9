SELECT file_id, place::INT AS header_no,
    CASE WHEN line LIKE '#CHROM%' THEN 'CHROM' WHEN line LIKE '##%' THEN split_part(line[3:], '=',
        1)
        END AS header_key,
    CASE WHEN line LIKE '##%=%' THEN line[strpos(line, '=') + 1:] END AS header_value,
    CASE WHEN header_value LIKE '<ID=%' THEN regexp_extract(header_value, '<ID=([^,>]*)', 1)
        END AS declared_id,
    CASE WHEN header_key = 'contig' THEN TRY_CAST(regexp_extract(
        regexp_replace(header_value, '"[^"]*"', '', 'g'), '[<,]length=([0-9]+)([,>]|$)', 1
    ) AS BIGINT) END AS contig_length,
    CASE WHEN line LIKE '#CHROM%' THEN string_split(line, chr(9))[10:] END AS samples
FROM (
    SELECT file_id, unnest(header_lines) AS line, generate_subscripts(header_lines, 1) AS place
    FROM input_files WHERE kind NOT IN ('pedigree', 'clinvar', 'hgmd')
)
