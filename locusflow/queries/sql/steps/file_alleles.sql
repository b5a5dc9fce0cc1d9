-- Each file's last record of each allele.
SELECT * FROM normalize_alleles
QUALIFY row_number() OVER (
    PARTITION BY file_id, chrom, start, reference, alternative ORDER BY line_no DESC, allele_no DESC
) = 1
