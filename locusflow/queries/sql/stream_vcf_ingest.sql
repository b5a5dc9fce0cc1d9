SELECT upload_id, line_no, chrom, pos, ref, alts, qual, filters,
    len(samples)::INT AS n_samples, sent_at
FROM upload_sites
