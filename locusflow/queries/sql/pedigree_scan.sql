SELECT set_id, sample_name, family_name,
    if(father IN ('0', '', '.'), NULL, father) AS father,
    if(mother IN ('0', '', '.'), NULL, mother) AS mother,
    CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unknown' END AS sex,
    if(affected IN (1, 2), affected = 2, NULL) AS affected
FROM pedigree_rows JOIN input_files USING (file_id)
WHERE kind = 'pedigree'
QUALIFY family_name = arg_min(family_name, line_no) OVER (PARTITION BY file_id)
    AND line_no = max(line_no) OVER (PARTITION BY file_id, family_name, sample_name)
