SELECT file_id, line_no, set_id, sample_name, bare AS chrom, pos AS start, info_end AS "end",
    decimals['CV'] AS cv, decimals['MQ'] AS mq
FROM info_records
JOIN tracks USING (file_id, set_id)
JOIN sample_cells USING (file_id, line_no, sample_name)
WHERE info_end >= pos AND cv IS NOT NULL AND mq IS NOT NULL
