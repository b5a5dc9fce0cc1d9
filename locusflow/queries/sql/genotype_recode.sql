SELECT file_id, line_no, allele_no, sample_name, gt, ad, dp, gq FROM calls
