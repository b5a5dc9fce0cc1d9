-- The greatest of each allele's four population frequencies.
SELECT file_id, line_no, allele_no, greatest(*COLUMNS('_frequency$')) AS max_frequency
FROM frequency_join
