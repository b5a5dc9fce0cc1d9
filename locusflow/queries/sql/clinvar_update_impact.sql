SELECT case_id, release, chrom, start, reference, alternative, count(*)::INT AS n_carriers
FROM cohort JOIN (
    SELECT release, chrom, start, reference, alternative FROM clinvar_entries
    GROUP BY ALL HAVING min(received_at) >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
) USING (release, chrom, start, reference, alternative)
WHERE carrier GROUP BY ALL
