-- The raw alleles, normalised one base at a time. "flank" is the unbroken sequence before "start".
WITH RECURSIVE stretches AS (
    SELECT release, chrom, min(pos) AS lo, max(pos) AS hi,
        string_agg(base, '' ORDER BY pos) AS bases
    FROM (
        SELECT *, pos - row_number() OVER (PARTITION BY release, chrom ORDER BY pos) AS stretch
        FROM genome_bases
    )
    GROUP BY release, chrom, stretch
), steps(spelt, step, start, a, b, flank) AS (
    SELECT s, 0, pos, raw_ref, raw_alt, coalesce(bases[:pos - lo], '')
    FROM (SELECT DISTINCT release, chrom, pos, raw_ref, raw_alt FROM raw_alleles) AS s
    LEFT JOIN stretches AS g ON g.release = s.release AND g.chrom = s.chrom
        AND pos - 1 BETWEEN lo AND hi AND raw_ref[-1] = raw_alt[-1]
    UNION ALL
    SELECT spelt, step + 1, start - extends::INT,
        (if(extends, flank[-1], '') || a)[:-2], (if(extends, flank[-1], '') || b)[:-2],
        if(extends, flank[:-2], flank)
    FROM (SELECT *, least(len(a), len(b)) = 1 AS extends FROM steps)
    WHERE a != b AND a[-1] = b[-1] AND NOT (extends AND flank = '')
), aligned AS (
    SELECT unnest(spelt), start, a, b, if(a = b, 0, [
        i FOR i IN range(least(len(a), len(b))) IF a[i + 1] != b[i + 1] OR i + 1 IN (len(a), len(b))
    ][1]) AS head
    FROM steps QUALIFY step = max(step) OVER (PARTITION BY spelt)
)
SELECT raw_alleles.*, start + head AS start, aligned.start + len(a) - 1 AS "end",
    a[head + 1:] AS reference, b[head + 1:] AS alternative
FROM raw_alleles JOIN aligned USING (release, chrom, pos, raw_ref, raw_alt)
