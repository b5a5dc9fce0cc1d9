WITH RECURSIVE spans AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY file_id, line_no, allele_no) AS id
    FROM svs WHERE sv_type NOT IN ('BND', 'INS')
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM spans AS a JOIN spans AS b USING (release, chromosome, sv_type)
    WHERE least(a."end", b."end") - greatest(a.start, b.start) + 1
        >= 0.75 * (greatest(a."end" - a.start, b."end" - b.start) + 1)
), reach(origin, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT origin, other FROM reach JOIN links USING (id)
)
SELECT arg_min(file_id, id) AS file_id, arg_min(line_no, id) AS line_no,
    arg_min(allele_no, id) AS allele_no, release, chromosome, sv_type,
    min(start) AS start, max("end") AS "end", count(*) AS n_calls, count(DISTINCT set_id) AS n_sets
FROM spans JOIN (SELECT id, min(origin) AS origin FROM reach GROUP BY id) USING (id)
GROUP BY origin, release, chromosome, sv_type
