-- A child's calls, each with the father's call "f" and the mother's call "m".
SELECT child.*, f, m
FROM cohort AS child
JOIN cohort AS f USING (file_id, line_no, allele_no)
JOIN cohort AS m USING (file_id, line_no, allele_no)
WHERE f.sample_name = child.father AND m.sample_name = child.mother
    AND list_unique([child.sample_name, child.father, child.mother]) = 3
