-- The same pairs for every record of the allele.
SELECT file_id, line_no, allele_no, allele_transcripts.* EXCLUDE (exons)
FROM normalize_alleles JOIN allele_transcripts USING (release, chrom, start, reference, alternative)
