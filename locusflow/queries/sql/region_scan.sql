SELECT kind, file_id, line_no, chrom, pos,
    if(info_end >= pos, info_end, pos + len(ref_allele) - 1) AS "end", ref_allele, alt_alleles
FROM records
LEFT JOIN (SELECT file_id, line_no, info_end FROM info_records) USING (file_id, line_no)
WHERE kind != 'coverage' AND bare = '6' AND pos <= 182500000 AND "end" >= 1200000
