SELECT file_id, line_no, sample_name, sample_no::INT AS sample_no, cell['GT'] AS gt,
    [p[1] || '=' || p[2] FOR p IN pairs] AS call_fields
FROM sample_cells WHERE kind = 'small_variants'
