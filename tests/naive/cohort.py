"""Reference implementations of the cohort queries, computed family by family."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tests.naive.alleles import frequency_join
from tests.naive.effects import analyses
from tests.naive.outputs import CUT_OFF
from tests.naive.scans import accepted_builds, pedigree_scan
from tests.naive.store import clinvar_import
from tests.naive.structural import evidence, sv_effects
from tests.naive.values import (
    ALLELE,
    AUTOSOMES,
    group_by,
    index_by,
    get_key,
    is_non_par_x,
    safe_divide,
    zygosity_counts,
)

CARRIER_ZYGOSITIES = ("het", "hom_alt", "hemi_alt")
REF_ONLY_ZYGOSITIES = ("hom_ref", "hemi_ref")
ALT_ONLY_ZYGOSITIES = ("hom_alt", "hemi_alt")
DOSAGE_BY_ZYGOSITY = {"hom_ref": 0, "het": 1, "hom_alt": 2}


@cache
def case_set_upsert(t):
    builds = accepted_builds(t)
    pedigree = index_by(pedigree_scan(t), "set_id", "sample_name")
    files = [
        f
        for f in t.files("small_variants").values()
        if f["file_id"] in builds and f["case_id"] is not None
    ]
    latest_set_ids = {
        max(f["set_id"] for f in group) for group in group_by(files, "case_id").values()
    }
    alleles = index_by(
        [row for row in frequency_join(t) if row["set_id"] in latest_set_ids],
        "case_id",
        *ALLELE
    )
    pedigree_defaults = dict(sex="unknown", affected=None, father=None, mother=None)
    return [
        pedigree.get((row["set_id"], call["sample_name"]), pedigree_defaults)
        | row
        | call
        for row in alleles.values()
        for call in row["calls"]
    ]


def carrier_calls(t):
    return [
        call for call in case_set_upsert(t) if call["zygosity"] in CARRIER_ZYGOSITIES
    ]


def _trio_calls(t):
    for child in case_set_upsert(t):
        calls = {call["sample_name"]: call for call in child["calls"]}
        if (
            len({child["sample_name"], child["father"], child["mother"]} & set(calls))
            == 3
        ):
            yield child, calls[child["father"]], calls[child["mother"]]


def _qualifying_genes(t, call):
    hits = (
        analyses(t)[get_key(call, ALLELE)]["worst"]
        if call["max_frequency"] < 0.01
        else []
    )
    return [
        hit["gene_id"]
        for hit in hits
        if hit["gene_source"] == "ensembl" and hit["severity"] <= 9
    ]


def _qualifying_calls(t):
    return [
        call | dict(gene_id=gene)
        for call in carrier_calls(t)
        for gene in _qualifying_genes(t, call)
    ]


def rare_or_clinvar_variants(t):
    rows = [
        calls[0]
        | dict(carriers=sorted(call["sample_name"] for call in calls))
        | dict(
            gnomad_frequency=max(
                calls[0]["gnomad_exomes_frequency"],
                calls[0]["gnomad_genomes_frequency"],
            )
        )
        for calls in group_by(carrier_calls(t), "case_id", *ALLELE).values()
    ]
    return [row for row in rows if row["gnomad_frequency"] < 0.01 or row["in_clinvar"]]


def cohort_allele_frequencies(t):
    n_cases_by_release = Counter(
        release for release, _ in group_by(case_set_upsert(t), "release", "case_id")
    )
    rows = []
    for calls in group_by(carrier_calls(t), *ALLELE).values():
        row = calls[0] | zygosity_counts([call["zygosity"] for call in calls])
        n_cases = len({call["case_id"] for call in calls})
        rows.append(
            row
            | dict(
                allele_count=len(calls) + row["num_hom_alt"],
                n_cases=n_cases,
                case_frequency=n_cases / n_cases_by_release[row["release"]],
            )
        )
    return rows


def de_novo_candidates(t):
    return [
        child
        for child, *parents in _trio_calls(t)
        if child["zygosity"] in ("het", "hemi_alt")
        and all(
            parent["zygosity"] in REF_ONLY_ZYGOSITIES and parent["ad"] == 0
            for parent in parents
        )
        and all(call["dp"] >= 10 and call["gq"] >= 20 for call in (child, *parents))
    ]


def recessive_candidates(t):
    rows = []
    for calls in group_by(case_set_upsert(t), "case_id", *ALLELE).values():
        affected, unaffected = (
            [call["zygosity"] for call in calls if call["affected"] is status]
            for status in (True, False)
        )
        segregates = (
            affected
            and set(affected) <= set(ALT_ONLY_ZYGOSITIES)
            and not set(unaffected) & set(ALT_ONLY_ZYGOSITIES)
        )
        if segregates and calls[0]["max_frequency"] < 0.01:
            rows.append(
                calls[0]
                | dict(
                    n_affected=len(affected), n_unaffected_het=unaffected.count("het")
                )
            )
    return rows


def compound_het_genes(t):
    counts = defaultdict(Counter)
    for child, father, mother in _trio_calls(t):
        for column, transmitting_parent, other_parent in (
            ("n_paternal", father, mother),
            ("n_maternal", mother, father),
        ):
            if (
                child["zygosity"] == "het"
                and transmitting_parent["zygosity"] in CARRIER_ZYGOSITIES
                and other_parent["zygosity"] in REF_ONLY_ZYGOSITIES
            ):
                for gene in _qualifying_genes(t, child):
                    counts[child["case_id"], child["sample_name"], gene][column] += 1
    return [
        dict(zip(("case_id", "sample_name", "gene_id"), key), **parental_counts)
        for key, parental_counts in counts.items()
        if len(parental_counts) == 2
    ]


def deletion_second_hits(t):
    deletions = defaultdict(set)
    for hit in sv_effects(t):
        if hit["gene_source"] == "ensembl" and hit["effects"][0] in (
            "transcript_ablation",
            "exon_loss_variant",
        ):
            for name, cell in hit["sv"]["cells"].items():
                if "1" in evidence(hit["sv"], cell)["gt"]:
                    deletions[hit["set_id"], name, hit["gene_id"]].add(hit["sv_uuid"])
    return [
        calls[0] | dict(n_alleles=len(calls), n_deletion_calls=len(deletions[key]))
        for key, calls in group_by(
            _qualifying_calls(t), "set_id", "sample_name", "gene_id"
        ).items()
        if key in deletions
    ]


def gene_burden(t):
    rows = []
    for calls in group_by(_qualifying_calls(t), "release", "gene_id").values():
        affected_flags = [
            call["affected"]
            for call in index_by(calls, "case_id", "sample_name").values()
        ]
        rows.append(
            calls[0]
            | dict(
                n_alleles=len(group_by(calls, *ALLELE)),
                n_cases=len(group_by(calls, "case_id")),
            )
            | dict(
                n_affected=affected_flags.count(True),
                n_unaffected=affected_flags.count(False),
            )
        )
    return rows


def clinvar_update_impact(t):
    key_columns = ("release", "chrom", "start", "ref", "alt")
    previous_rows = clinvar_import(t, lambda file: file["received_at"] < CUT_OFF)
    added_keys = set(index_by(clinvar_import(t), *key_columns)) - set(
        index_by(previous_rows, *key_columns)
    )
    groups = group_by(carrier_calls(t), "case_id", *ALLELE)
    return [
        calls[0] | dict(n_carriers=len(calls))
        for group_key, calls in groups.items()
        if group_key[1:] in added_keys
    ]


def sample_qc_metrics(t):
    rows = []
    for calls in group_by(case_set_upsert(t), "case_id", "sample_name").values():
        counts = Counter(call["zygosity"] for call in calls)
        non_ref_calls = [
            call for call in calls if call["zygosity"] in CARRIER_ZYGOSITIES
        ]
        snvs = [
            {call["reference"], call["alternative"]}
            for call in non_ref_calls
            if call["var_type"] == "snv"
        ]
        n_transitions = sum(bases in ({"A", "G"}, {"C", "T"}) for bases in snvs)
        n_substitutions = sum(len(bases - {"N"}) == 2 for bases in snvs)
        rows.append(
            calls[0]
            | dict(
                n_het=counts["het"],
                n_hom_alt=counts["hom_alt"],
                n_hemi_alt=counts["hemi_alt"],
                n_uncounted=counts["none"],
            )
            | dict(
                n_snv=len(snvs),
                n_indel=sum(call["var_type"] == "indel" for call in non_ref_calls),
            )
            | dict(ts_tv=safe_divide(n_transitions, n_substitutions - n_transitions))
            | dict(
                mean_dp=safe_divide(
                    sum(call["dp"] for call in non_ref_calls), len(non_ref_calls)
                )
            )
        )
    return rows


def sample_sex_check(t):
    rows = []
    for calls in group_by(case_set_upsert(t), "case_id", "sample_name").values():
        x_zygosities = [
            c["zygosity"]
            for c in calls
            if c["zygosity"] in CARRIER_ZYGOSITIES
            and is_non_par_x(c["release"], c["chrom"], c["start"])
        ]
        het_fraction = safe_divide(x_zygosities.count("het"), len(x_zygosities))
        inferred_sex = (
            "unknown"
            if len(x_zygosities) < 5
            else "male" if het_fraction < 0.2 else "female"
        )
        rows.append(
            calls[0]
            | dict(
                n_carried=len(x_zygosities),
                het_share=het_fraction,
                inferred_sex=inferred_sex,
                declared_sex=calls[0]["sex"],
            )
            | dict(conflict={inferred_sex, calls[0]["sex"]} == {"male", "female"})
        )
    return rows


def mendelian_error_rates(t):
    transmissible_alleles = {"hom_ref": [0], "het": [0, 1], "hom_alt": [1]}
    trios = {}
    for child, father, mother in _trio_calls(t):
        row = trios.setdefault(
            (child["case_id"], child["sample_name"]),
            child | dict(n_tested=0, n_errors=0),
        )
        if child["chrom"] in AUTOSOMES and all(
            call["zygosity"] in DOSAGE_BY_ZYGOSITY for call in (child, father, mother)
        ):
            possible_dosages = {
                a + b
                for a in transmissible_alleles[father["zygosity"]]
                for b in transmissible_alleles[mother["zygosity"]]
            }
            row["n_tested"] += 1
            row["n_errors"] += (
                DOSAGE_BY_ZYGOSITY[child["zygosity"]] not in possible_dosages
            )
    return [
        row | dict(error_rate=safe_divide(row["n_errors"], row["n_tested"]))
        for row in trios.values()
    ]


def sample_relatedness(t):
    dosages_by_sample_pair = defaultdict(list)
    for row in index_by(case_set_upsert(t), "case_id", *ALLELE).values():
        for a, b in combinations(row["calls"], 2):
            is_comparable = (
                row["chrom"] in AUTOSOMES
                and a["zygosity"] in DOSAGE_BY_ZYGOSITY
                and b["zygosity"] in DOSAGE_BY_ZYGOSITY
            )
            dosage_pairs = (
                [
                    sorted(
                        [
                            DOSAGE_BY_ZYGOSITY[a["zygosity"]],
                            DOSAGE_BY_ZYGOSITY[b["zygosity"]],
                        ]
                    )
                ]
                if is_comparable
                else []
            )
            dosages_by_sample_pair[
                row["case_id"], a["sample_name"], b["sample_name"]
            ] += dosage_pairs
    return [
        dict(case_id=case_id, sample_a=a, sample_b=b, n_alleles=len(dosage_pairs))
        | dict(
            n_both_het=dosage_pairs.count([1, 1]), n_opposite=dosage_pairs.count([0, 2])
        )
        | dict(
            kinship=safe_divide(
                dosage_pairs.count([1, 1]) - 2 * dosage_pairs.count([0, 2]),
                sum(dosages.count(1) for dosages in dosage_pairs),
            )
        )
        for (case_id, a, b), dosage_pairs in dosages_by_sample_pair.items()
    ]


def duplicate_sample_search(t):
    alleles_by_sample = {
        sample: {get_key(call, ALLELE) for call in calls}
        for sample, calls in group_by(
            carrier_calls(t), "case_id", "sample_name"
        ).items()
    }
    rows = []
    for a, b in combinations(sorted(alleles_by_sample), 2):
        n_shared = len(alleles_by_sample[a] & alleles_by_sample[b])
        jaccard = n_shared / (
            len(alleles_by_sample[a]) + len(alleles_by_sample[b]) - n_shared
        )
        if a[0] != b[0] and jaccard >= 0.8:
            rows.append(
                dict(
                    case_a=a[0],
                    sample_a=a[1],
                    case_b=b[0],
                    sample_b=b[1],
                    n_shared=n_shared,
                    jaccard=jaccard,
                )
            )
    return rows
