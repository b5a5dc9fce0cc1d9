"""End-to-end CLI tests, from text inputs to text exports. All test data is synthetic."""

import pytest

from locusflow import __version__
from locusflow.cli import main
from tests.gene_example import SEQUENCE
from tests.text_files import read_export, write_text

COLUMNS = ("#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO")
HG19 = "##contig=<ID=chr1,length=249250621>"
LOCUS_COLUMNS = ("release", "chromosome", "start", "end", "bin")


def site(chrom, pos, ref, alt, info=".", *genotype_fields, filters="PASS"):
    return chrom, pos, ".", ref, alt, ".", filters, info, *genotype_fields


def build_gtf_lines(attributes):
    features = [
        ("exon", 11, 40),
        ("exon", 71, 80),
        ("exon", 111, 140),
        ("gene", 11, 140),
    ]
    features += [
        ("CDS", 17, 40),
        ("CDS", 71, 80),
        ("CDS", 111, 121),
        ("stop_codon", 122, 124),
    ]
    return [
        "#!comment",
        *(
            ("chr1", "test", *feature, ".", "+", ".", attributes)
            for feature in features
        ),
    ]


def replace_triple_quotes(text):
    return text.replace('"""', "'")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a directory with a genome, gene models, a pedigree and a store built in two imports."""
    folder = tmp_path_factory.mktemp("jobs")
    genome = write_text(
        folder / "genome.fa",
        [
            ">X",
            "ACGT",
            ">1 first",
            *(SEQUENCE[i : i + 40].lower() for i in range(0, 150, 40)),
        ],
    )
    write_text(folder / "genome.fa.fai", [("X", 4, 3, 4, 5), ("1", 150, 17, 40, 41)])
    write_text(
        folder / "refseq.gtf.gz",
        build_gtf_lines(
            'gene_id "ABC"; transcript_id "NM_1.2"; db_xref "GeneID:7"; gene "ABC";'
        ),
    )
    write_text(
        folder / "ensembl.gtf",
        build_gtf_lines(
            'gene_id "ENSG7"; transcript_id "ENST7"; transcript_version "3"; gene_name "ABC";'
        ),
    )
    write_text(
        folder / "family.ped",
        [
            "# family sample father mother sex affected",
            "F  son 0 mum 1 2\r",
            ("F", "mum", 0, 0, 2, 1),
            "G mum 0 0 1 1",
        ],
    )

    gnomad = write_text(
        folder / "exomes.vcf.bgz",
        [
            COLUMNS,
            site(1, 21, "AA", "A", "AC=5;nhomalt=1;AF=1.364e-05"),
            site(2, 5, "A", "C"),
        ],
    )
    clinvar = write_text(
        folder / "clinvar.tsv.gz",
        [
            (*LOCUS_COLUMNS, "reference", "alternative"),
            ("GRCh37", 1, 29, 29, 585, "G", "A"),
        ]
        + [("GRCh38", 1, 31, 31, 585, "T", "A")],
    )
    hgmd = write_text(
        folder / "hgmd.tsv",
        [
            (*LOCUS_COLUMNS, "variation_name"),
            *(("GRCh37", 1, 28, 29, 585, name) for name in "AB"),
        ],
    )
    build_args = [
        "build-store",
        "--store",
        str(folder / "store"),
        "--release",
        "GRCh37",
    ]
    assert (
        main(
            [
                *build_args,
                "--genome",
                genome,
                "--gnomad-exomes",
                gnomad,
                "--region",
                "chr1:1-1,000",
                "--notes",
                "tool:0",
                "gnomad:r2",
                "clinvar:old",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                *build_args,
                "--clinvar",
                clinvar,
                "--hgmd",
                hgmd,
                "--notes",
                "clinvar:new",
            ]
        )
        == 0
    )
    return folder


def annotation_arguments(folder, output_dir):
    paths = dict(store="store", refseq="refseq.gtf.gz", ensembl="ensembl.gtf")
    return [f"--{name}={folder / path}" for name, path in paths.items()] + [
        "--release=GRCh37",
        f"--output={output_dir}",
    ]


def test_stats(folder, capsys):
    assert main(["stats", "--store", str(folder / "store")]) == 0
    expected_lines = [
        f"{table}\tGRCh37\t1\t1"
        for table in ("clinvar_var", "gnomad_exome_var", "hgmd_locus")
    ]
    assert capsys.readouterr().out.splitlines()[1:] == expected_lines


def test_reports_catalogue_rows_with_mismatched_release(spark, folder):
    (report_path,) = folder.glob("store/reports/*/clinvar_rows_of_other_releases")
    assert [
        row.start_pos for row in spark.read.parquet(str(report_path)).collect()
    ] == [31]


def test_annotate(spark, folder, tmp_path):
    genotype_fields = ("GT:AD:DP:GQ", "1/1:0,9:9:27", "0/1:5,4:9:40")
    records = [
        site("chr1", 29, "G", "A,*", ".", *genotype_fields),
        site("chr1", 20, "AA", "A", ".", *genotype_fields),
        "chr1\tcut short",
    ]
    records += [
        site("chrX", 2_700_000, "A", "C", ".", *genotype_fields),
        site("chrUn", 1, "A", "C", ".", *genotype_fields),
    ]
    calls_vcf = write_text(
        tmp_path / "calls.vcf.gz", [HG19, (*COLUMNS, "FORMAT", "son", "mum"), *records]
    )
    grch38_vcf = write_text(
        tmp_path / "other.vcf",
        ["##contig=<ID=chr1,length=248956422>", COLUMNS, site("chr1", 29, "G", "A")],
    )
    sample_sheet = write_text(
        tmp_path / "sheet.tsv",
        [
            ("set_id", "case_id", "calls", "pedigree"),
            (1, 8, calls_vcf, folder / "family.ped"),
            (2, "", grch38_vcf, ""),
        ],
    )
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "annotate",
                *annotation_arguments(folder, output_dir),
                f"--genome={folder / 'genome.fa'}",
                f"--sheet={sample_sheet}",
                "--tsv=tsv.gz",
            ]
        )
        == 0
    )

    header, (missense, deletion, chrx_variant) = read_export(
        output_dir / "variants.tsv.gz" / "set_id=1"
    )
    assert len(header) == 49
    genotype = "{'mum':{'gt':'0/1','ad':4,'dp':9,'gq':40},'son':{'gt':'1/1','ad':9,'dp':9,'gq':27}}"
    effect = 'TRUE c.13G>A p.G5S {"missense_variant"} 0'
    assert replace_triple_quotes(" ".join(missense.values())) == (
        f"GRCh37 1 1 29 29 585 G A snv 8 1 {{}} {genotype} 1 0 1 0 0 TRUE {'0 ' * 16}7 NM_1.2 "
        f"{effect} ENSG7 ENST7.3 {effect}"
    )
    expected = dict(
        start="19",
        reference="GA",
        gnomad_exomes_frequency="1.364E-5",
        gnomad_exomes_heterozygous="3",
    )
    assert (
        expected | dict(refseq_hgvs_c="c.4del", refseq_hgvs_p="p.A3Lfs*8")
    ).items() <= deletion.items()
    assert (
        dict(
            chromosome_no="23", num_hemi_alt="1", num_het="1", refseq_effect="."
        ).items()
        <= chrx_variant.items()
    )

    _, versions = read_export(output_dir / "db_info.tsv.gz" / "genomebuild=GRCh37")
    assert [(row["db_name"], row["release"]) for row in versions] == [
        ("clinvar", "new"),
        ("gnomad", "r2"),
        ("tool", __version__),
    ]

    def read_report_column(name, column):
        return [
            row[column]
            for row in spark.read.parquet(str(output_dir / "reports" / name)).collect()
        ]

    assert read_report_column("refused_runs", "wrong_files") == [[grch38_vcf]]
    assert read_report_column("skipped_contigs", "chrom") == ["chrUn"]
    assert read_report_column("malformed_lines", "line_no") == [5]
    assert len(read_report_column("store_gaps", "chrom")) == 94
    assert [path.name for path in (output_dir / "variants").glob("set_id=*")] == [
        "set_id=1"
    ]
    assert (output_dir / "_SUCCESS").exists()


def test_annotate_svs(folder, tmp_path):
    columns = (*COLUMNS, "FORMAT", "son")
    method = "SVMETHOD=EMBL.DELLYv1.1.3"
    genotype_fields = ("GT:GQ:FT:RDCN:DR:DV:RR:RV", "0/1:59:PASS:2:0:0:7:4")
    delly_lines = [
        "##FILTER=<ID=LowQual>",
        "##INFO=<ID=CT>",
        "##INFO=<ID=IMPRECISE>",
        HG19,
        columns,
    ]
    delly_lines += [
        site(
            "chr2",
            10265,
            "A",
            "A[chr1:249239891[",
            f"SVTYPE=BND;{method};CIPOS=-5,6",
            *genotype_fields,
        )
    ]
    delly_lines += [
        site(
            "chr1",
            1,
            "C",
            "<DEL>",
            f"SVTYPE=DEL;END=150;{method};AFFECTED_CARRIERS=1",
            *genotype_fields,
        )
    ]
    delly_lines += [
        site(
            "chr1",
            9000,
            "C",
            "<DEL>",
            "SVTYPE=DEL;END=9500",
            *genotype_fields,
            filters="LowQual",
        )
    ]
    generic_lines = [
        HG19,
        columns,
        site("chr1", 10, "C", "<DEL>", "SVTYPE=DEL;END=160", "GT", "1/1"),
    ]
    windows = [
        site("chr1", 1, "N", "<W>", "END=100", "CV:MQ", "1.0:40"),
        site("chr1", 101, "N", "<W>", "END=200", "CV:MQ", "2.5:50"),
    ]
    output_dir = tmp_path / "out"
    args = [
        "--calls",
        write_text(tmp_path / "b.vcf.gz", delly_lines),
        write_text(tmp_path / "a.vcf", generic_lines),
    ]
    args += [
        "--coverage",
        write_text(tmp_path / "depth.vcf", [columns, *windows]),
        "--default-label=mine",
    ]
    assert (
        main(
            [
                "annotate-svs",
                *annotation_arguments(folder, output_dir),
                *args,
                "--sequential-ids",
                "--set-id=0",
                "--tsv=tsv",
            ]
        )
        == 0
    )

    _, (deletion, mate, breakend) = read_export(output_dir / "svs.tsv" / "set_id=0")
    info = "{'affectedCarriers':1,'backgroundCarriers':0,'unaffectedCarriers':0}"
    genotype = "{'son':{'amq':43,'anc':1.5,'cn':2,'gq':59,'gt':'0/1','pec':0,'pev':0,'src':11,'srv':4}}"
    uuid = "00000000-0000-0000-0000-000000000002"
    callers = '{"DELLY2_SVv1.1.3","mine"}'
    assert replace_triple_quotes(" ".join(deletion.values())) == (
        f"GRCh37 1 1 585 1 1 585 3to5 1 150 0 0 0 0 . 0 {uuid} {callers} DEL DEL {info} 0 0 1 0 0 "
        f"{genotype}"
    )
    assert (
        dict(
            start="249239891",
            pe_orientation="5to3",
            bin="2486",
            bin2="585",
            end_ci_right="6",
        ).items()
        <= mate.items()
    )
    assert (
        dict(chromosome="2", pe_orientation="3to5", bin2="2486").items()
        <= breakend.items()
    )

    _, (effect,) = read_export(output_dir / "feature_effects.tsv" / "set_id=0")
    terms = 'TRUE {"transcript_ablation","coding_transcript_variant"}'
    assert (
        " ".join(effect.values())
        == f". 0 {uuid} 7 NM_1.2 {terms} ENSG7 ENST7.3 {terms}"
    )


@pytest.fixture(scope="module")
def prepared(folder):
    """Prepare an assembly once and return the CLI arguments for it and the store."""
    files = dict(genome="genome.fa", refseq="refseq.gtf.gz", ensembl="ensembl.gtf")
    common_args = [f"--assembly={folder / 'assembly'}", "--release=GRCh37"]
    assert (
        main(
            [
                "prepare",
                *common_args,
                *(f"--{name}={folder / path}" for name, path in files.items()),
            ]
        )
        == 0
    )
    return [*common_args, f"--store={folder / 'store'}"]


@pytest.fixture(scope="module")
def exported(folder, prepared):
    """Annotate a set with string IDs using the prepared assembly and return its export path."""
    records = [site("1", 29, "G", "A"), site("1", 20, "AA", "A")]
    args = [
        "--calls",
        write_text(folder / "panel.vcf", [COLUMNS, *records]),
        "--tsv=tsv.gz",
    ]
    output_args = [
        "--set-id=run 7/b+1",
        "--case-id=007",
        f"--output={folder / 'panel'}",
    ]
    assert main(["annotate", *prepared, *args, *output_args]) == 0
    (export_path,) = folder.glob("panel/variants.tsv.gz/set_id=*")
    return export_path


def test_annotation_jobs_accept_prepared_assembly_and_string_ids(
    prepared, exported, tmp_path
):
    columns = ("set_id", "case_id", "start", "refseq_hgvs_p", "gnomad_exomes_frequency")
    assert [[row[name] for name in columns] for row in read_export(exported)[1]] == [
        ["run 7/b+1", "007", "29", "p.G5S", "0"],
        ["run 7/b+1", "007", "19", "p.A3Lfs*8", "1.364E-5"],
    ]

    calls_vcf = write_text(
        tmp_path / "sv.vcf", [COLUMNS, site("1", 1, "C", "<DEL>", "END=150")]
    )
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "annotate-svs",
                *prepared,
                "--calls",
                calls_vcf,
                "--tsv=tsv",
                f"--output={output_dir}",
            ]
        )
        == 0
    )
    _, (effect,) = read_export(output_dir / "feature_effects.tsv" / "set_id=.")
    assert (effect["set_id"], effect["case_id"], effect["ensembl_gene_id"]) == (
        ".",
        ".",
        "ENSG7",
    )


@pytest.mark.parametrize("command", ["annotate", "annotate-svs"])
def test_command_fails_when_its_only_run_is_rejected(
    prepared, tmp_path, capsys, command
):
    grch38_vcf = write_text(
        tmp_path / "other.vcf", ["##contig=<ID=chr1,length=248956422>", COLUMNS]
    )
    assert (
        main(
            [command, *prepared, "--calls", grch38_vcf, f"--output={tmp_path / 'out'}"]
        )
        == 1
    )
    assert "refused runs: 1" in capsys.readouterr().err
    assert not (tmp_path / "out" / "_SUCCESS").exists()


def test_strict_mode_checks_selected_contigs_and_fails_on_any_rejected_run(
    folder, prepared, tmp_path, capsys
):
    valid_vcf = write_text(
        tmp_path / "fine.vcf", [COLUMNS, site(1, 29, "G", "A", "AF=0.5")]
    )
    grch38_vcf = write_text(
        tmp_path / "other.vcf", ["##contig=<ID=chr1,length=248956422>", COLUMNS]
    )
    store_arg = f"--store={tmp_path / 'store'}"
    catalogue_args = [
        f"--{catalogue}={valid_vcf}"
        for catalogue in ("exac", "thousand-genomes", "gnomad-exomes", "gnomad-genomes")
    ]
    assert (
        main(
            [
                "build-store",
                store_arg,
                "--release=GRCh37",
                f"--genome={folder / 'genome.fa'}",
                *catalogue_args,
            ]
        )
        == 0
    )

    sample_sheet = write_text(
        tmp_path / "sheet.tsv",
        [("set_id", "calls"), ("a", valid_vcf), ("b", grch38_vcf)],
    )
    args = [
        store_arg,
        f"--sheet={sample_sheet}",
        f"--output={tmp_path / 'out'}",
        "--strict",
    ]
    assert main(["annotate", *prepared, *args, "--test-contigs", "1"]) == 1
    assert "refused runs: 1" in capsys.readouterr().err
    assert [path.name for path in tmp_path.glob("out/variants/set_id=*")] == [
        "set_id=a"
    ]


@pytest.mark.parametrize("fault", ["the header", "line 2"])
def test_refresh_rejects_malformed_export(folder, exported, tmp_path, capsys, fault):
    header, _ = read_export(exported)
    lines = [header[::-1]] if fault == "the header" else [header, header[1:]]
    args = [
        f"--exports={write_text(tmp_path / 'bad.tsv', lines)}",
        f"--output={tmp_path / 'out'}",
    ]
    assert main(["refresh", f"--store={folder / 'store'}", *args]) == 1
    assert fault in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
