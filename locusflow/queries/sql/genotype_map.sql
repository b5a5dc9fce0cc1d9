SELECT file_id, line_no, allele_no, concat('{', string_agg(
    printf('"""%s""":{"""gt""":"""%s""","""ad""":%d,"""dp""":%d,"""gq""":%s}',
        replace(sample_name, '"""', ''), gt, ad, dp, gq_text),
    ',' ORDER BY sample_name
), '}') AS genotype
FROM allele_split LEFT JOIN calls USING (file_id, line_no, allele_no) GROUP BY ALL
