"""Tests for parsing each SV caller's VCF dialect and computing mean depth from a coverage track."""

import pytest

from locusflow.operators.coverage import with_mean_depth
from locusflow.operators.structural.callers import (
    EVIDENCE_FIELDS,
    extract_sample_evidence,
)
from locusflow.plans.structural_variants import StructuralVariants
from locusflow.runtime.frames import conform_to_schema, create_local_dataframe
from locusflow.sources.inputs import Inputs
from locusflow.sources.schemas import INPUT_SCHEMAS
from tests.comparison import collect_dicts
from tests.odd_tables import COLUMN_LINE

# Expected caller label -> (VCF header lines, sample call, expected evidence fields).
DIALECTS = {
    "DELLY2_SVv1.1.3": (
        ["##FILTER=<ID=LowQual>", "##INFO=<ID=CT>", "##INFO=<ID=IMPRECISE>"],
        "GT=0/1 GQ=59 FT=PASS RDCN=2 DR=0 DV=0 RR=7 RV=4",
        dict(gt="0/1", gq=59, pec=0, pev=0, src=11, srv=4, cn=2),
    ),
    "MANTAv1.6.0": (
        ["##source=GenerateSVCandidates 1.6.0"],
        "GT=1/1 GQ=53 PR=0,2 SR=0,20",
        dict(gt="1/1", gq=53, pec=2, pev=2, src=20, srv=20),
    ),
    "DRAGEN_SVv3.10": (
        ["##source=DRAGEN 3.10", "##FILTER=<ID=MinQUAL>", "##INFO=<ID=MATEID>"],
        "GT=1/1 PR=5,2",
        dict(gt="1/1", pec=7, pev=2, src=0, srv=0),
    ),
    "DRAGEN_CNVvSW: 3.10, HW: 7": (
        [
            '##DRAGENVersion=<ID=dragen,Version="SW: 3.10, HW: 7">',
            "##DRAGENCommandLine=<ID=dragen>",
            "##FILTER=<ID=cnvBinSupportRatio>",
        ],
        "GT=0/1 SM=0.321909 CN=1 BC=1 PE=1,1",
        dict(gt="0/1", pev=2, anc=0.321909, pc=1),
    ),
    "GATK_GCNVvUNKNOWN": (
        ["##FORMAT=<ID=QSE>", "##FORMAT=<ID=QSS>"],
        "GT=1 CN=1 NP=1",
        dict(gt="1", cn=1, pc=1),
    ),
    "XHMMv2016_01_04.cc14e52": (
        ["##FORMAT=<ID=NDQ>", "##FORMAT=<ID=DSCVR>"],
        "GT=2 RD=3.47",
        dict(gt="0", anc=3.47),
    ),
    "MELTv2.2.2": (
        ["##source=MELTv2.2.2", "##FILTER=<ID=hDP>"],
        "GT=1/1 DP=3 AD=3",
        dict(gt="1/1", pec=3, pev=3, src=0, srv=0),
    ),
    "GENERICvUNKNOWN": (
        [],
        "GT=0/1 GQ=59 FT=LowQual",
        dict(gt="0/1", gq=59, ft=["LowQual"]),
    ),
}


@pytest.fixture(scope="module")
def evidence_by_label(spark):
    files, records = [], []
    for file_id, (header, call, _) in enumerate(DIALECTS.values()):
        keys, values = map(":".join, zip(*(field.split("=") for field in call.split())))
        files.append((file_id, "sv", "GRCh37", [*header, f"{COLUMN_LINE}\tsample"]))
        records.append(
            (
                file_id,
                1,
                "1",
                100,
                "<DEL>",
                "END=900;SVMETHOD=EMBL.DELLYv1.1.3",
                keys,
                [values],
            )
        )
    input_dfs = {
        "input_files": create_local_dataframe(
            spark,
            files,
            "file_id int, kind string, genome_release string, header_lines array<string>",
        ),
        "sv_records": create_local_dataframe(
            spark,
            records,
            "file_id int, line_no int, chrom string, pos int, alt_alleles string, info string, "
            "format_keys string, samples array<string>",
        ),
    }
    tables = {
        name: conform_to_schema(df, INPUT_SCHEMAS[name])
        for name, df in input_dfs.items()
    }
    svs = StructuralVariants(Inputs.from_tables(spark, **tables))
    labelled_df = extract_sample_evidence(svs.described).join(
        svs.labels.drop("caller"), "file_id"
    )
    return {
        row.pop("label"): row
        for row in collect_dicts(
            labelled_df.select("label", "gt", "ft", "gq", *EVIDENCE_FIELDS)
        )
    }


@pytest.mark.parametrize("label", DIALECTS)
def test_extracts_evidence_for_each_caller(evidence_by_label, label):
    populated_fields = {
        name: value
        for name, value in evidence_by_label[label].items()
        if value not in (None, [])
    }
    assert populated_fields == DIALECTS[label][2]


def test_mean_depth_weights_windows_by_overlap_fraction(spark):
    expected = {
        (1, 100): (1.0, 40),
        (701, 900): (2.0, 50),
        (401, 600): (1.5, 45),
        (451, 600): (pytest.approx(2.5 / 1.5), 47),
        (401, 550): (pytest.approx(2.0 / 1.5), 43),
        (201, 600): (1.25, 43),
        (5000, 6000): (0.0, 0),
    }
    track_schema = "set_id bigint, sample_name string"
    span_schema = f"{track_schema}, chrom string, start bigint, end bigint"
    windows = [
        (1, "s", "1", start, start + 99, *((1.0, 40.0) if start < 500 else (2.0, 50.0)))
        for start in range(1, 1000, 100)
    ]
    depth_df = with_mean_depth(
        create_local_dataframe(
            spark,
            [(1, "s", "1", *bounds, True) for bounds in expected],
            f"{span_schema}, depth_relevant boolean",
        ),
        create_local_dataframe(spark, windows, f"{span_schema}, cv double, mq double"),
        create_local_dataframe(spark, [(1, "s")], track_schema),
    )
    assert {
        (row.start, row.end): (row.track_anc, row.amq) for row in depth_df.collect()
    } == expected
