-- The coverage file that counts for each set and sample.
SELECT set_id, samples[1] AS sample_name, arg_max(file_id, (file_rank, file_id)) AS file_id
FROM input_files JOIN vcf_header_catalog USING (file_id)
WHERE kind = 'coverage' AND len(samples) = 1 GROUP BY ALL
