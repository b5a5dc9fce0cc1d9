"""Extract family members from pedigrees and match them to the samples of call files."""

from pyspark.sql import DataFrame

from locusflow.operators.headers import filter_files_by_kind
from locusflow.operators.keyed import INPUT_ORDER, last_wins
from locusflow.runtime.frames import conform_to_schema, summarize

_SAMPLES_SCHEMA = (
    "file_id bigint, sample_name string, place int, "
    "sex string, affected boolean, father string, mother string"
)


def get_family_members(pedigree_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per set and member of the first family in that set's pedigree file.

    If an individual is listed more than once, the last line is kept. Unknown parents and unknown
    affected status are null.
    """
    pedigree_files = filter_files_by_kind(files, "pedigree").selectExpr(
        "file_id", "set_id", "file_rank"
    )
    first_families = summarize(
        pedigree_rows, ["file_id"], family_name="min_by(family_name, line_no)"
    )
    family_rows = pedigree_rows.join(
        first_families, ["file_id", "family_name"], "left_semi"
    )
    members = last_wins(
        family_rows.join(pedigree_files, "file_id"),
        ["set_id", "sample_name"],
        INPUT_ORDER,
    )
    return members.selectExpr(
        "set_id",
        "sample_name",
        "family_name",
        "if(father IN ('0', '', '.'), NULL, father) AS father",
        "if(mother IN ('0', '', '.'), NULL, mother) AS mother",
        "CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unknown' END AS sex",
        "CASE affected WHEN 2 THEN true WHEN 1 THEN false END AS affected",
    )


def collect_samples_by_file(
    call_files: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return one row per file with ``people``, an array of its samples sorted by name.

    Each element has ``sample_name``, ``place`` (the 0-based sample column index), and ``sex``,
    ``affected``, ``father`` and ``mother`` from ``get_family_members``. These four are unknown
    for samples without a pedigree row.
    """
    samples = call_files.selectExpr(
        "file_id", "set_id", "posexplode_outer(sample_names) AS (place, sample_name)"
    )
    if members is not None:
        samples = samples.join(members, ["set_id", "sample_name"], "left")
    sample_struct = "struct(sample_name, place, coalesce(sex, 'unknown') AS sex, affected, father, mother)"
    return summarize(
        conform_to_schema(samples, _SAMPLES_SCHEMA),
        ["file_id"],
        people=f"sort_array(collect_list(if(place IS NULL, NULL, {sample_struct})))",
    )
