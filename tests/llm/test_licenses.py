"""Test the license scan against naive phrase search, and fuzzy matching on edited notices."""

import random

import pytest

from locusflow.llm.license_templates import BASE_TEMPLATES, DEFAULT_TEMPLATES, Template
from locusflow.llm.licenses import scan_licenses
from tests.llm.corpora import (
    ALPHANUMERIC,
    EDGE_CASE_TEXTS,
    create_corpus,
    apply_random_edits,
    sort_rows,
    lower,
    assign_random_ids,
    random_words,
)

NOTICE = next(t for t in DEFAULT_TEMPLATES if t.label == "mit" and t.min_similarity < 1)


def brute_force(rows, templates):
    phrases = [ALPHANUMERIC.findall(lower(template.text)) for template in templates]
    for doc_id, text in rows:
        words = ALPHANUMERIC.findall(lower(text))
        matches = [
            (pos, pos + len(phrase), template_idx, templates[template_idx].label, 1.0)
            for pos in range(len(words))
            for template_idx, phrase in enumerate(phrases)
            if words[pos : pos + len(phrase)] == phrase
        ]
        yield doc_id, len(words), matches


def collect_license_matches(spark, rows, *options):
    result = scan_licenses(create_corpus(spark, rows), *options).collect()
    return sort_rows(
        (doc_id, n_words, list(map(tuple, matches)))
        for doc_id, n_words, matches in result
    )


def test_finds_all_exact_matches_including_in_edge_case_rows(spark):
    rng = random.Random(9)
    templates = (
        *BASE_TEMPLATES,
        Template("echo", "by by by by by"),
        Template("one", "É"),
    )
    fragments = [
        "CC-BY",
        "cc",
        "by",
        "by by by",
        "General Public",
        "public license",
        "license",
    ]
    fragments += ["all_rights", "reserved", "éall", "É", "é"]
    texts = [" ".join(rng.choices(fragments, k=60)) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 5000,
        " ".join(random_words(rng, 200_000)) + " All rights reserved.",
    ]
    rows = assign_random_ids(rng, texts)
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (None, texts[4]),
        (None, None),
    ]
    expected = sort_rows(brute_force(rows, templates))
    assert len({match[2] for *_, matches in expected for match in matches}) == len(
        templates
    )
    assert collect_license_matches(spark, rows, templates) == expected


def test_fuzzy_match_spans_alignment_diagonals_and_is_verified(spark):
    words = ALPHANUMERIC.findall(lower(NOTICE.text))
    n = len(words)
    variants = [
        words,
        [
            *words[:15],
            "very",
            "much",
            *words[15:30],
            *words[31:40],
            "other",
            *words[41:],
        ],
        words[: n // 2],
        [*words[n // 2 :], *words[: n // 2]],
        ["other" if pos % 4 == 0 else word for pos, word in enumerate(words)],
        [*words, "and", *words],
    ]
    rows = [
        (i, " ".join(["some", "preamble", *variant, "more", "text"]))
        for i, variant in enumerate(variants)
    ]
    assert [
        matches for *_, matches in collect_license_matches(spark, rows, [NOTICE])
    ] == [
        [(2, n + 2, 0, "mit", 1.0)],
        [(2, n + 3, 0, "mit", pytest.approx(1 - 4 / n))],
        [],
        [],
        [],
        [(2, n + 2, 0, "mit", 1.0), (n + 3, 2 * n + 3, 0, "mit", 1.0)],
    ]


def test_fuzzy_match_handles_edits_before_first_seed_hit_and_long_insertions(spark):
    words = ALPHANUMERIC.findall(lower(NOTICE.text))
    # The edits to these notices are synthetic.
    rows = [
        (0, "This is libre and unencumbered software released into the public domain"),
        (1, " ".join([*words[:24], *["extra"] * 9, *words[24:]])),
    ]
    assert [
        matches
        for *_, matches in collect_license_matches(
            spark, rows, [DEFAULT_TEMPLATES[-1], NOTICE]
        )
    ] == [
        [(0, 11, 0, "unlicense", pytest.approx(10 / 11))],
        [(0, 58, 1, "mit", pytest.approx(40 / 49))],
    ]


def min_edit_distance(pattern, words):
    """Return the minimum edit distance between the pattern and any contiguous span of words."""
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, word in enumerate(words):
            row.append(
                min(
                    prev_row[pos] + (word != pattern_word),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return min(row)


def test_notice_matches_iff_a_span_meets_similarity_threshold(spark):
    rng = random.Random(10)
    templates = [t for t in DEFAULT_TEMPLATES if t.min_similarity < 1]
    templates.append(Template("short", "do what you want with it", 0.6))
    patterns = [ALPHANUMERIC.findall(lower(template.text)) for template in templates]
    # Generate synthetic notices by randomly editing the templates.
    texts = [
        random_words(rng, i % 3)
        + apply_random_edits(rng, words, rng.randint(1, len(words) // 2))
        + random_words(rng, 2)
        for i, words in enumerate(patterns * 60)
    ]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    for doc_id, _, matches in collect_license_matches(spark, rows, templates):
        best_scores = [
            1 - min_edit_distance(pattern, texts[doc_id]) / len(pattern)
            for pattern in patterns
        ]
        expected = [
            (i, s)
            for i, s in enumerate(best_scores)
            if s >= templates[i].min_similarity - 1e-9
        ]
        assert sorted((match[2], match[4]) for match in matches) == expected


def test_each_default_template_matches_its_own_text(spark):
    rows = [
        (template_idx, f"/* {t.text.upper()} */")
        for template_idx, t in enumerate(DEFAULT_TEMPLATES)
    ]
    assert collect_license_matches(spark, rows) == sort_rows(
        brute_force(rows, DEFAULT_TEMPLATES)
    )


def test_accepts_empty_table_and_rejects_template_without_words(spark):
    assert collect_license_matches(spark, []) == []
    with pytest.raises(ValueError):
        collect_license_matches(spark, [], [Template("none", "...")])
