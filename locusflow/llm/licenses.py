"""License text detection by diagonal voting, running entirely in the JVM.

1. Each word k-gram in a document is hashed and joined to the template k-grams. Each hit votes for
   its *diagonal*: its position in the document minus its position in the template.
2. An exact match puts all of a template's votes on one diagonal. Insertions and deletions shift
   later votes to a neighbouring diagonal, so each diagonal also counts the votes of neighbours
   within the template's maximum edit distance.
3. On diagonals with enough votes, each run of votes is extended in both directions to find the
   passage with the smallest word edit distance to the template.

The first vote of each run (its anchor) includes all the words the passage could span, so the corpus
is read only once and only votes are shuffled.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from locusflow.functions.text import quote
from locusflow.llm.license_templates import DEFAULT_TEMPLATES, Template
from locusflow.llm.tasks import materialize_to_scratch, select_id_and_text
from locusflow.llm.words import ALPHANUMERIC_WORD
from locusflow.runtime.frames import derive, derive_once, summarize

# Limits the size of the template broadcast and of the alphabet used to encode words as characters.
MAX_TEMPLATE_WORDS = 50_000

_DOCUMENT_KEY = ["doc_id", "fingerprint"]


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD, template.text.encode().lower().decode())


def _max_edits(template: Template) -> int:
    return math.floor(
        (1 - template.min_similarity) * len(_tokenize_template(template)) + 1e-9
    )


def _ngram_width(template: Template, k: int) -> int:
    """Return ``k``, reduced if the allowed edits could otherwise break every template k-gram."""
    return max(
        1, min(k, len(_tokenize_template(template)) // (_max_edits(template) + 1))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    lengths = [len(_tokenize_template(template)) for template in templates]
    if not lengths or min(lengths) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"each template needs words, and all may have {MAX_TEMPLATE_WORDS}"
        )
    rows = ", ".join(
        f"({template_id}, {quote(template.label)}, {_max_edits(template)}, "
        f"split({quote(' '.join(_tokenize_template(template)))}, ' '), {_ngram_width(template, k)})"
        for template_id, template in enumerate(templates)
    )
    return spark.sql(f"VALUES {rows} AS t(template, label, max_edits, wording, width)")


def _ngram_hash(words: str, start: str, width: int) -> str:
    return f"xxhash64({width}, {', '.join(f'get({words}, {start} + {i})' for i in range(width))})"


def _generate_votes(
    docs: DataFrame, templates: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one row per vote, plus one sentinel row per input row.

    Sentinel rows have a null ``template`` and hold the document's ``n_words``.
    """
    width_cases = " ".join(
        f"WHEN {width} THEN {_ngram_hash('wording', 'place', width)}"
        for width in widths
    )
    template_grams = templates.selectExpr(
        "*", "explode(sequence(0, size(wording) - width)) AS place"
    ).selectExpr(
        f"CASE width {width_cases} END AS gram",
        "template",
        "place",
        "get(wording, place - 1) AS previous",
        "place + max_edits AS n_behind",
        "size(wording) - place + max_edits AS n_ahead",
    )

    lowercase_expr = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    tokenized = derive_once(
        select_id_and_text(docs),
        fingerprint="xxhash64(text)",
        words=f"regexp_extract_all({lowercase_expr}, {quote(ALPHANUMERIC_WORD)}, 0)",
    )
    # The extra position after the last word produces the document's sentinel row.
    positions = tokenized.selectExpr(
        *_DOCUMENT_KEY, "words", "explode(sequence(0, size(words))) AS at"
    )
    stack_args = ", ".join(
        f"{width}, {_ngram_hash('words', 'at', width)}" for width in widths
    )
    doc_grams = positions.selectExpr(
        "*", f"stack({len(widths)}, {stack_args}) AS (width, gram)"
    )
    anchor_expr = (
        "struct(place, slice(words, at + 1 - least(at, n_behind), least(at, n_behind)) AS behind, "
        "slice(words, at + 1, n_ahead) AS ahead)"
    )
    return (
        doc_grams.join(broadcast(template_grams), "gram", "left")
        .filter(f"template IS NOT NULL OR (at = size(words) AND width = {widths[0]})")
        .selectExpr(
            *_DOCUMENT_KEY,
            "bigint(size(words)) AS n_words",
            "template",
            "at - place AS diagonal",
            "place",
            f"if(template IS NULL OR get(words, at - 1) = previous, NULL, {anchor_expr}) AS anchor",
        )
    )


def _find_candidates(votes: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the anchors on diagonals that have enough votes, counting neighbouring diagonals."""
    diagonals = summarize(
        votes,
        [*_DOCUMENT_KEY, "template", "diagonal"],
        n_votes="size(collect_set(place))",
        anchors="collect_set(anchor)",
    )
    # Window frame bounds must be constants, so scale diagonals by the allowed drift.
    neighbour_window = (
        f"OVER (PARTITION BY {', '.join(_DOCUMENT_KEY)}, template "
        "ORDER BY diagonal / (max_edits + 0.5D) RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    )
    vote_counts = derive(
        diagonals.join(broadcast(templates), "template"),
        n_nearby=f"sum(n_votes) {neighbour_window}",
        drift="if(n_votes > size(wording) - width, 0, max_edits)",
    )
    # Each edit removes the votes of at most `width` k-grams.
    has_enough_votes = "n_nearby > size(wording) - width * (max_edits + 1)"
    return vote_counts.filter(has_enough_votes).selectExpr(
        "* EXCEPT (anchors)", "inline(anchors)"
    )


def _encode_words_as_chars(words: str) -> str:
    """Build SQL that encodes each word as one character, so ``levenshtein`` counts word edits.

    All words absent from the template map to the same character.
    """
    hex_code = "lpad(hex(256 + coalesce(array_position(wording, word), 0)), 4, '0')"
    return f"decode(unhex(array_join(transform({words}, word -> {hex_code}), '')), 'UTF-16BE')"


def _best_extension(words: str, target: str, side: str) -> str:
    """Build SQL that finds the prefix or suffix of ``words`` closest to ``target``.

    ``side`` is ``left`` for a prefix or ``right`` for a suffix. The expression returns a struct of
    the edit distance (``edits``) and the extension's length (``n_words``).
    """
    lengths = (
        f"sequence(greatest(0, length({target}) - drift), length({target}) + drift)"
    )
    edits = f"levenshtein({side}({words}, n), {target}) AS edits"
    n_words = f"least(n, length({words})) AS n_words"
    return f"array_min(transform({lengths}, n -> struct({edits}, {n_words})))"


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    encoded = derive_once(
        candidates,
        behind=_encode_words_as_chars("behind"),
        ahead=_encode_words_as_chars("ahead"),
        spelling=_encode_words_as_chars("wording"),
    )
    extended = derive_once(
        encoded,
        head=_best_extension("behind", "left(spelling, place)", "right"),
        tail=_best_extension("ahead", "substr(spelling, place + 1)", "left"),
    )
    scored = derive(
        extended, edits="head.edits + tail.edits", at="bigint(diagonal + place)"
    )
    return scored.filter("edits <= max_edits").selectExpr(
        *_DOCUMENT_KEY,
        "struct(at - head.n_words AS start, at + tail.n_words AS end, "
        "template, label, 1 - edits / size(wording) AS similarity) AS found",
    )


def _select_best_matches(verified_matches: DataFrame) -> DataFrame:
    """Collect ``matches`` per document, dropping fuzzy matches that mostly overlap a better one.

    Only matches of the same template are compared.
    """
    is_better = (
        "o.template = m.template "
        "AND 2 * (least(o.end, m.end) - greatest(o.start, m.start)) > m.end - m.start "
        "AND array(-o.similarity, o.end - o.start, o.start) "
        "< array(-m.similarity, m.end - m.start, m.start)"
    )
    return derive(
        summarize(
            verified_matches, _DOCUMENT_KEY, matches="sort_array(collect_set(found))"
        ),
        matches=f"filter(matches, m -> m.similarity = 1 OR NOT exists(matches, o -> {is_better}))",
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES, k: int = 3
) -> DataFrame:
    """Find all passages that match a license template.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``matches``, a sorted array of
    structs with ``start`` and ``end`` (zero-based word offsets, end exclusive), ``template`` (its
    index), ``label`` and ``similarity``. Text is split on non-alphanumeric ASCII characters, and
    A-Z are lowercased. All exact matches are reported, even if they overlap. Fuzzy matches are
    found regardless of where the edits occur; those that mostly overlap are deduplicated by
    highest similarity, then shortest length.

    Null text has no words. Each row is scanned independently on its full text, so duplicate rows
    and null IDs get no special handling. Other columns are ignored. Empty input produces empty
    output.
    """
    template_table = _build_template_table(docs.sparkSession, templates, k)
    widths = sorted({_ngram_width(template, k) for template in templates})
    votes = materialize_to_scratch(
        _generate_votes(docs, template_table, widths), "votes"
    )
    verified_matches = _verify_candidates(
        _find_candidates(votes.filter("template IS NOT NULL"), template_table)
    )
    matches = _select_best_matches(verified_matches)
    join_condition = expr("l.doc_id <=> r.doc_id AND l.fingerprint = r.fingerprint")
    joined = (
        votes.filter("template IS NULL")
        .alias("l")
        .join(matches.alias("r"), join_condition, "left")
    )
    return joined.selectExpr(
        "l.doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )
