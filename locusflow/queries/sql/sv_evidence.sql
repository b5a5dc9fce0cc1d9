WITH fields AS (
    SELECT *, caller = 'DELLY2_SV' AS delly, caller IN ('MANTA', 'DRAGEN_SV') AS manta,
        caller = 'DRAGEN_CNV' AS dragen, caller = 'GATK_GCNV' AS gcnv, caller = 'MELT' AS melt,
        map_from_entries([(k, coalesce(ints[k], 0))
        FOR k IN ['DR', 'DV', 'RR', 'RV', 'BC', 'CN', 'NP']])
            AS n,
        map_from_entries([(k, [
            coalesce(TRY_CAST(regexp_extract(string_split(cell[k], ',')[i], '^[+-]?[0-9]+$')
                AS INT), 0)
            FOR i IN [1, 2]
        ]) FOR k IN ['PR', 'SR', 'PE', 'AD']]) AS pair
    FROM sv_describe JOIN recoded USING (file_id, line_no, allele_no)
    JOIN caller_detect USING (file_id)
)
SELECT file_id, line_no, allele_no, sample_name, caller, gt,
    coalesce(string_split(nullif(cell['FT'], 'PASS'), ';'), []) AS ft,
    ints['GQ'] AS gq,
    CASE WHEN delly THEN n['DR'] + n['DV'] WHEN manta THEN pair['PR'][1] + pair['PR'][2]
        WHEN melt THEN coalesce(ints['DP'], -1) END AS pec,
    CASE WHEN delly THEN n['DV'] WHEN manta THEN pair['PR'][2]
        WHEN dragen THEN pair['PE'][1] + pair['PE'][2] WHEN melt THEN pair['AD'][1] END AS pev,
    CASE WHEN delly THEN n['RR'] + n['RV'] WHEN manta THEN pair['SR'][1] + pair['SR'][2]
        WHEN melt THEN 0 END AS src,
    CASE WHEN delly THEN n['RV'] WHEN manta THEN pair['SR'][2] WHEN melt THEN 0 END AS srv,
    CASE WHEN delly THEN ints['RDCN'] WHEN gcnv THEN n['CN'] END AS cn,
    CASE WHEN dragen THEN coalesce(decimals['SM'], 0)
        WHEN caller = 'XHMM' THEN coalesce(decimals['RD'], 0) END AS anc,
    CASE WHEN dragen THEN n['BC'] WHEN gcnv THEN n['NP'] END AS pc
FROM fields
