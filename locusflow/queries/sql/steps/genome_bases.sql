-- One row per sequenced position.
SELECT genome_release AS release,
    regexp_replace(regexp_replace(chrom, '^chr', ''), '^M$', 'MT') AS chrom,
    unnest(range(start_pos, start_pos + len(bases))) AS pos,
    unnest(string_split(upper(bases), '')) AS base
FROM genome_lines
