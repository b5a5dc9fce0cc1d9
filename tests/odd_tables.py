"""Generate small input tables with a high density of edge cases.

All data is synthetic, including the deliberately corrupted values. Transcripts with tiny exons,
variants and windows are packed into a few kilobases so that random placement produces boundary
cases. One region starts at the first base of a contig, one spans the end of a pseudo-autosomal
region, and each contains a gap and a 5,000-base repeat.
"""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import count

OFFSETS = {"5": 0, "X": 2_699_000, "MT": 30_000}
SAMPLES = ["mum", "dad", "Zoë", 'a "quoted" one', "Kid 2"]
GENOTYPES = (
    ["0/1"] * 4
    + ["0/0"] * 4
    + ["1/1"] * 2
    + "1|0 0|1 1/2 2/2 2|. ./1 ./. . 1 0 0/1/1 1/0|2 x/1 01/1".split()
    + [""]
)
INVALID_INTEGERS = [".", "", "n/a", "1.5", "1e3"]
COLUMN_LINE = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"
SV_DIALECTS = [
    (
        ["##FILTER=<ID=LowQual>", "##INFO=<ID=CT,Number=1>", "##INFO=<ID=IMPRECISE>"],
        "GT:GQ:FT:RDCN:DR:DV:RR:RV",
    ),
    (
        ["##source=GenerateSVCandidates", "##source=GenerateSVCandidates 1.6.0 beta"],
        "GT:FT:GQ:PR:SR",
    ),
    (
        [
            '##DRAGENVersion=<ID=d,Version="SW: 1, HW: 2">',
            "##DRAGENCommandLine",
            "##FILTER=<ID=cnvBinSupportRatio>",
        ],
        "GT:SM:BC:PE",
    ),
    (
        ["##source=wrapped MELTv0.1", "##source=MELTv2.2", "##FILTER=<ID=hDP>"],
        "GT:DP:AD",
    ),
    (["##source=DRAGEN", "##FILTER=<ID=MinQUAL>", "##INFO=<ID=MATEID>"], "GT:PR"),
    (["##FORMAT=<ID=QSE>", "##FORMAT=<ID=QSS>"], "GT:CN:NP"),
    (["##FORMAT=<ID=NDQ>", "##FORMAT=<ID=DSCVR>"], "RD:GT"),
    (
        [
            '##INFO=<ID=X,Description="unlike ID=CT">',
            "##FORMAT=<ID=QSES>",
            "##FORMAT=<ID=QSS>",
        ],
        "GT:GQ:FT",
    ),
]


def generate_edge_case_tables(seed=7):
    """Return rows by table name. IDs and positions do not collide with the shared test data."""
    builder = _EdgeCaseTableBuilder(seed)
    for release in ("GRCh37", "GRCh38"):
        builder.add_release(release)
    builder.add_uploads()
    return builder.tables


class _EdgeCaseTableBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.tables = defaultdict(list)
        self.ids = count(900_000)
        self.release = None
        self.bases = {}
        self.sites = []

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *rare_values):
        return self.pick(*rare_values) if self.random.random() < 0.12 else default

    def dna(self, length):
        return "".join(self.random.choices("ACGT", k=length))

    def number(self, max_value=60):
        return self.mostly(str(self.random.randint(0, max_value)), *INVALID_INTEGERS)

    def numbers(self, n, max_value=60):
        return ",".join(self.number(max_value) for _ in range(self.mostly(n, 1, n + 1)))

    def spelling(self, chrom):
        return self.pick("", "chr") + (self.pick("M", "MT") if chrom == "MT" else chrom)

    def locus(self, max_offset=1500):
        chrom = self.pick(*OFFSETS)
        return chrom, OFFSETS[chrom] + self.random.randint(1, max_offset)

    def add_file(self, kind, set_id, header, table_name, rows, case_id=None, rank=0):
        file_id = next(self.ids)
        received_at = datetime(2024, self.pick(1, 7, 10), 1, tzinfo=UTC) - timedelta(
            microseconds=self.pick(0, 0, -1)
        )
        self.tables["input_files"].append(
            dict(
                file_id=file_id,
                kind=kind,
                set_id=set_id,
                case_id=case_id,
                file_rank=rank,
            )
            | dict(
                genome_release=self.release,
                file_path=f"made-up/{file_id}",
                received_at=received_at,
                header_lines=header,
            )
        )
        line_numbers = sorted(self.random.sample(range(1, 300_000), len(rows)))
        self.tables[table_name] += [
            row | dict(file_id=file_id, line_no=line_no)
            for row, line_no in zip(rows, line_numbers)
        ]

    def add_release(self, release):
        self.release = release
        for chrom in OFFSETS:
            self.add_contig(chrom)
            for _ in range(14):
                self.add_transcript(chrom)
        self.sites = [self.site() for _ in range(260)]
        self.add_catalogues()
        shared_case_id = next(self.ids)
        for case_id, n_samples in (
            (shared_case_id, 3),
            (shared_case_id, 5),
            (next(self.ids), 3),
            (None, 2),
            (next(self.ids), 0),
        ):
            self.add_set(case_id, self.random.sample(SAMPLES[:n_samples], n_samples))
        for entry in (None, ":", "a:b:c", "tool:0.1", " tool:0.2", "dot:.", "a:later"):
            self.tables["release_entries"].append(
                dict(entry_no=next(self.ids), genome_release=release, entry=entry)
            )

    def add_contig(self, chrom):
        fragments = [
            self.pick(
                self.dna(20),
                self.dna(20).lower(),
                self.dna(1) * 6,
                self.dna(3) * 4,
                self.dna(9),
            )
            for _ in range(150)
        ]
        first_segment = ("AAAAAA" + "".join(fragments))[:1500]
        segments = {
            1: first_segment[:700] + "NN" + first_segment[702:],
            1601: "CA" * 2500 + self.dna(400),
        }
        self.bases[chrom] = {}
        for start, sequence in segments.items():
            self.bases[chrom].update(
                enumerate(sequence.upper(), OFFSETS[chrom] + start)
            )
            line_width = self.pick(61, 1200)
            self.tables["genome_lines"] += [
                dict(
                    genome_release=self.release,
                    chrom=self.spelling(chrom),
                    start_pos=OFFSETS[chrom] + start + i,
                    bases=sequence[i : i + line_width],
                )
                for i in range(0, len(sequence), line_width)
            ]

    def add_transcript(self, chrom):
        source = (
            "ensembl"
            if (chrom, self.release) == ("MT", "GRCh38")
            else self.pick("refseq", "ensembl")
        )
        gene_prefix, alt_gene_prefix = (
            ("7", "ENSG7") if source == "refseq" else ("ENSG7", "7")
        )
        position = OFFSETS[chrom] + self.mostly(
            self.random.randint(1, 1200), 20_000, 40_000
        )
        exons = []
        for _ in range(self.random.randint(1, 5)):
            exons.append((position, position + self.pick(0, 1, 4, 30, 75, 120)))
            position = exons[-1][1] + 1 + self.pick(0, 1, 3, 9, 17, 60)
        cds = sorted(self.random.randint(exons[0][0], exons[-1][1]) for _ in range(2))
        cds = self.pick(
            cds, cds, [exons[0][0], exons[-1][1]], [None, None], [cds[0], None]
        )
        transcript = dict(
            accession=f"T{self.random.randint(1, 99)}.{next(self.ids)}",
            genome_release=self.release,
        )
        transcript |= dict(
            gene_source=source,
            gene_id=f"{gene_prefix}{self.pick(1, 2, 3, 4)}",
            strand=self.pick("+", "-"),
        )
        transcript |= dict(
            alt_gene_id=self.mostly(
                f"{alt_gene_prefix}{self.pick(1, 2, 3, 4, 5)}", None
            ),
            cds_start=cds[0],
            cds_end=cds[1],
        )
        for start, end in exons:
            row = transcript | dict(
                chrom=self.spelling(chrom), exon_start=start, exon_end=end
            )
            self.tables["transcript_exons"] += [
                row | self.mostly({}, {"alt_gene_id": None}, {"cds_end": None})
            ] * self.mostly(1, 2)

    def site(self):
        chrom, pos = self.locus()
        pos = self.mostly(
            pos,
            *(
                OFFSETS[chrom] + offset
                for offset in (
                    1,
                    4,
                    999,
                    1500,
                    1550,
                    1601,
                    6590,
                    12_000,
                    30_000,
                    90_000,
                )
            ),
        )
        ref = "".join(
            self.bases[chrom].get(pos + i, "A")
            for i in range(self.pick(1, 1, 1, 2, 3, 4, 7, 40))
        )
        alts = [
            self.pick(
                self.dna(len(ref)),
                self.dna(len(ref)),
                ref[0],
                ref[-1],
                ref + ref,
                ref + self.dna(3),
                self.dna(2) + ref,
                self.dna(3),
            )
            for _ in range(self.mostly(1, 2, 3))
        ]
        return (
            chrom,
            pos,
            ref,
            [
                self.mostly(alt, ref, alt.lower(), "*", "<NON_REF>", "N", "")
                for alt in alts
            ],
        )

    def site_record(self):
        chrom, pos, ref, alts = self.pick(*self.sites)
        contig = self.mostly(self.spelling(chrom), chrom, chrom, "chrUn", "x", "23")
        return (
            dict(
                chrom=contig,
                pos=pos,
                ref_allele=self.mostly(ref, ref.lower()),
                alt_alleles=",".join(alts) or None,
            ),
            len(alts),
        )

    def add_catalogues(self):
        set_id = next(self.ids)
        gnomad_keys = "AC nhomalt AC_male AC_XY"
        info_keys_by_kind = dict(
            exac="AC_Het AC_Hom AC_Hemi",
            thousand_genomes="Het Hom Hemi AC_Hom",
            gnomad_exomes=gnomad_keys,
            gnomad_genomes=gnomad_keys,
        )
        for kind, info_keys in info_keys_by_kind.items():
            for rank in (1, 0):
                rows = [self.population_record(info_keys.split()) for _ in range(50)]
                self.add_file(
                    kind,
                    set_id,
                    [COLUMN_LINE[:-7]],
                    "population_records",
                    rows,
                    rank=rank,
                )
        header_prefix = "release\tchromosome\tstart\tend\tbin\t"
        for header in (
            "reference\talternative",
            "reference\talternative\tmore",
            "reference\talternatives",
        ):
            self.add_file(
                "clinvar",
                set_id,
                [header_prefix + header],
                "clinvar_rows",
                [self.clinical_row() for _ in range(40)],
            )
        for header in ([header_prefix + "variation_name"], []):
            self.add_file(
                "hgmd",
                set_id,
                header,
                "hgmd_rows",
                [self.clinical_row() for _ in range(60)],
            )

    def population_record(self, info_keys):
        record, n_alts = self.site_record()
        frequencies = ",".join(
            self.pick(
                "0", "0.01", "0.5", "1e-4", "2.5E-5", "0.001", ".", "1e999", "nan"
            )
            for _ in range(n_alts)
        )
        entries = [f"{key}={self.numbers(n_alts)}" for key in info_keys] + [
            f"AF={frequencies}",
            "XAF=1",
        ]
        entries.append(
            self.pick("nonpar", "nonpar", info_keys[0], f"{info_keys[1]}=7", "nonpar2")
        )
        self.random.shuffle(entries)
        return record | dict(
            info=self.mostly(";".join(entries), ";".join(entries[2:]), ".", None)
        )

    def clinical_row(self):
        chrom, pos, ref, alts = self.pick(*self.sites)
        row = dict(
            genome_release=self.mostly(self.release, "GRCh37"),
            chromosome=self.spelling(chrom),
            start_pos=pos,
        )
        row |= dict(
            end_pos=pos + self.pick(len(ref) - 1, 1, 0, -5, 300, 9000), reference=ref
        )
        row |= dict(
            alternative=self.mostly(alts[0], "A" * 999, "A" * 1000),
            variation_name=f"CM{next(self.ids)}",
        )
        row |= dict(pathogenicity=self.pick("Pathogenic", "likely benign", "other"))
        return row | self.mostly({}, *({column: None} for column in row))

    def add_set(self, case_id, samples):
        set_id = next(self.ids)
        chr1_length, wrong_build_length = (249250621, 248956422)[
            :: 1 if self.release == "GRCh37" else -1
        ]
        misleading_attribute = f'note="a,length={wrong_build_length},"'
        contig_line = f"##contig=<ID={self.spelling('1')},{misleading_attribute},length={chr1_length}>"
        header = [
            "##contig=<ID=1,length=5>",
            "##flag",
            "# a remark",
            contig_line,
            "\t".join([COLUMN_LINE, *samples]),
        ]

        records = []
        for _ in range(160):
            record, n_alts = self.site_record()
            records.append(
                record
                | self.cells(
                    self.pick("GT:AD:DP:GQ", "GT:AD:DP:GQ", "DP:SQ:GT:GQ:AD"),
                    samples,
                    n_alts,
                )
            )
        self.add_file(
            "small_variants", set_id, header, "small_variant_records", records, case_id
        )

        members = [
            ("Zoë", "dad", "mum", 1, 1),
            ("dad", "0", ".", 1, 1),
            ("mum", None, "mum", 2, 0),
        ]
        members += [
            ("Zoë", "dad", "mum", self.pick(1, 2), 2),
            ("Kid 2", "dad", "mum", 9, None),
        ]
        rows = [
            dict(
                zip(("sample_name", "father", "mother", "sex", "affected"), member),
                family_name="F",
            )
            for member in members
        ]
        self.add_file(
            "pedigree",
            set_id,
            [],
            "pedigree_rows",
            rows + [rows[2] | dict(family_name="A", sex=1)],
            case_id,
        )

        for rank in (2, 1, 1, 0)[: self.mostly(4, 1)]:
            caller_header, format_keys = self.pick(SV_DIALECTS[0], *SV_DIALECTS)
            wrong_build_header = self.mostly(
                [], [f"##contig=<ID=1,length={wrong_build_length}>"]
            )
            rows = [
                self.sv_record() | self.cells(format_keys, samples, 1)
                for _ in range(self.mostly(40, 0))
            ]
            file_case_id = self.pick(case_id, case_id, None)
            self.add_file(
                "sv",
                set_id,
                wrong_build_header + caller_header + header,
                "sv_records",
                rows,
                file_case_id,
                rank,
            )
        for sample_names in (samples[:1], samples[:1], samples[1:2], samples[1:3]):
            rows = [self.window() for _ in range(self.mostly(50, 0))]
            self.add_file(
                "coverage",
                set_id,
                ["\t".join([COLUMN_LINE, *sample_names])],
                "coverage_records",
                rows,
                case_id,
                self.pick(0, 1),
            )

    def cells(self, format_keys, samples, n_alts):
        def generate_value(key):
            if key in ("AD", "PR", "SR", "PE"):
                return self.pick("30,0", self.numbers(n_alts + 1))
            if key in ("SQ", "SM", "RD"):
                return self.pick("0", "93", "45.570", ".5", "inf", ".")
            choices = {"GT": GENOTYPES, "FT": ["PASS", ".", "low;PASS"]}
            return (
                self.pick(*choices[key])
                if key in choices
                else self.number(5 if key == "RDCN" else 99)
            )

        raw_cells = [
            ":".join(map(generate_value, format_keys.split(":")))
            for _ in range(self.mostly(len(samples), 1, 6))
        ]
        raw_cells = [
            self.mostly(cell, cell, None, cell[:5], cell + ":9") for cell in raw_cells
        ]
        return dict(
            format_keys=self.mostly(format_keys, format_keys, None, "."),
            samples=self.mostly(raw_cells, raw_cells, None),
        )

    def sv_record(self):
        chrom, pos = self.locus(self.pick(300, 300, 1500))
        end = pos + self.mostly(
            self.pick(400, 400, 500, 9000) + self.random.randint(0, 60),
            0,
            2,
            -1,
            40_000_000,
        )
        target = f"{self.mostly('chr5', 'chrUn', 'M')}:{self.random.randint(1, 300)}"
        breakends = [
            f"A[{target}[",
            f"A[{target}[",
            f"ac]{target}]",
            f"]{target}]T",
            f"[{target}[T",
        ]
        sv_type = self.pick(
            "DEL", "DEL", "DEL", "DUP", "INV", "INS", "CNV", "BND", "BND"
        )
        alt = self.pick(*breakends) if sv_type == "BND" else f"<{sv_type}>"
        alt = self.mostly(
            alt,
            "<DEL>,<DUP:TANDEM>",
            f"{alt},{breakends[3]}",
            "ACGT",
            "<CPX>",
            "<BND>",
            ".",
            None,
            f"A[{target}]",
        )
        entries = [
            f"SVTYPE={sv_type}",
            f"END={end}",
            f"CIPOS=-{self.numbers(2)}",
            f"CIEND={self.numbers(2)}",
        ]
        entries += [
            "SVMETHOD=EMBL.DELLYv1.1",
            f"AFFECTED_CARRIERS={self.number()}",
            f"UNAFFECTED_CARRIERS={self.number()}",
        ]
        info = ";".join(
            self.mostly(entry, entry, entry, "PRECISE") for entry in entries
        )
        filters = self.mostly("PASS", None, "a;LowQual", "lowqual", "LowQual2")
        return dict(
            chrom=self.mostly(self.spelling(chrom), chrom, "23", "Un"),
            pos=pos,
            ref_allele="A",
            alt_alleles=alt,
            filters=filters,
            info=info,
            qual=self.pick(None, 30.0, -1.0),
        )

    def window(self):
        chrom, pos = self.locus(self.pick(1500, 1500, 30_000, 900_000))
        end = pos + self.mostly(self.pick(0, 99, 99, 700), -1, 6000, 20_000)
        depth = self.mostly(self.pick("0", "0.5", "0.7", "1.25"), ".")
        cell = f"{depth}:{self.mostly(self.pick('40', '45', '42.5'), '')}"
        return dict(
            chrom=self.spelling(chrom),
            pos=pos,
            ref_allele="N",
            info=self.mostly(f"END={end}", f"END=1;END={end}", None),
            format_keys="CV:MQ",
            samples=[cell],
        )

    def add_uploads(self):
        valid_fields = [
            "1",
            "007",
            ".",
            "acgt",
            "A,",
            "1e3",
            "q;r",
            "B=1;A1=2;A=x=y;B;Ü",
            "GT:DP",
            "0/1:3",
            "",
        ]
        invalid_overrides = [
            (0, "."),
            (1, "1234567890"),
            (1, "١٢"),
            (3, "AX"),
            (5, ""),
            (5, "nan"),
            (5, "1e999"),
            (5, " 3"),
        ]
        overrides = [
            *invalid_overrides,
            (2, "a\rb"),
            (4, "."),
            (5, ".5"),
            (6, ""),
            (7, "."),
            (8, "."),
        ]
        lines = [
            "\t".join(valid_fields[:i] + [text] + valid_fields[i + 1 :])
            for i, text in overrides
        ]
        lines += [
            "\t".join(valid_fields[:n]) + ending
            for n in (7, 8, 9, 11)
            for ending in ("", "\r", "\r\r")
        ]
        lines += [None, "", "\r", " ", "#x", "\t" * 7]
        for upload_id in (next(self.ids), next(self.ids)):
            for line_no, text in zip(
                self.random.sample(range(1, 300_000), len(lines)), lines
            ):
                sent_at = datetime(2024, 3, 31, 1, tzinfo=UTC) + timedelta(
                    microseconds=self.pick(0, -1, 10**12)
                )
                self.tables["upload_lines"] += [
                    dict(
                        upload_id=upload_id,
                        line_no=line_no,
                        line_text=text,
                        sent_at=sent_at,
                    )
                ] * self.pick(1, 2)
