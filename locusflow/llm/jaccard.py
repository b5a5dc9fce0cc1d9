"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas 2021).

1. Count every shingle across the corpus. Shingles unique to one document cannot contribute to an
   overlap, so they only count towards its set size. Documents with the same remaining tokens and
   size, such as copies or filled-in forms, share a fingerprint (the ``twin`` column) and are
   deduplicated into one set.
2. Partition similar sets into groups of bounded size. Each group stores the union of its tokens,
   which is its row of the token-group matrix.
3. A query's overlap with the union is an upper bound on its overlap with any member, so members are
   only compared with queries whose bound is high enough. Matrix lookups use only each set's rarest
   tokens (prefix filtering): sets that share none of these cannot reach the threshold (Chaudhuri
   et al. 2006).
4. Each group comparison outputs link counts and a spanning forest, never a row per pair.

A large cluster of near-duplicates (a *hot anchor*) spans many groups. Jaccard distance is a metric,
so all sets within half the allowed distance of the cluster's consensus set link with each other.
Links between the groups of this *core* are counted without comparing them. Only sets outside the
core are compared with every group in their cluster. Deduplication avoids even that, because it
needs no link counts and skips groups that are already connected.

Shingles are compared by 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number, struct, xxhash64

from locusflow.llm import arrays
from locusflow.llm.exchange import (
    MAX_PARTITIONS,
    BucketPlan,
    Sampler,
    mark_positions,
    plan_buckets,
    unpack_marks,
)
from locusflow.llm.tasks import (
    Columns,
    make_batch_builder,
    map_blocks,
    materialize_to_scratch,
    broadcast_value,
    select_id_and_text,
)
from locusflow.llm.token_groups import TokenGroup, meets_threshold, min_reachable_labels
from locusflow.llm.words import SPACED_LOWER, Words
from locusflow.operators.components import connected_components
from locusflow.runtime.frames import derive, summarize

_HOT_KEY_THRESHOLD = 255
_UNSALTED_PAIRS = 16
# Group comparison cost is measured in member tokens, plus a fixed overhead per group.
_TOKENS_PER_TASK = 1 << 22
_TOKENS_PER_OPENING = 1000
_SETS_SCHEMA = "doc_id bigint, size bigint, twin binary, anchor bigint, tokens binary, probes binary"
_GROUPS_SCHEMA = (
    "group_id bigint, ids array<bigint>, copies array<bigint>, sizes array<bigint>, "
    "labels array<bigint>, n_links array<bigint>, tokens binary, holders binary, "
    "probes array<bigint>, anchor bigint, in_core boolean"
)
_ANCHOR_KEY = ["anchor", "in_core"]
_LINKS_SCHEMA = "ids array<bigint>, labels array<bigint>, roots array<bigint>, n_links array<bigint>"


@dataclass(frozen=True)
class JoinOptions:
    """Similarity and partitioning options. Only ``shingle_words`` and ``threshold`` affect results.

    Each group is limited to roughly ``group_members`` sets and ``group_tokens`` tokens. Each task
    counts about ``bucket_size`` shingles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    group_members: int = 512
    group_tokens: int = 1 << 18
    bucket_size: int = 1 << 20

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a ratio of small integers, so that boundary comparisons are exact."""
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return Fraction(self.threshold).limit_denominator(1_000_000)


class _Shingles:
    """The sorted distinct shingles of each document in a block."""

    def __init__(self, block: pa.RecordBatch, width: int):
        words = Words(block["text"], SPACED_LOWER)
        # Pad short, non-empty documents so that they produce one shingle.
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        symbols = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(words.counts + padding - width + 1, 0)
        shingle_starts = arrays.ranges(
            arrays.counts_to_offsets(words.counts + padding)[:-1], counts
        )
        tokens = arrays.mix64(arrays.window_hashes(symbols, width)[shingle_starts])
        offsets = arrays.counts_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            tokens[start:end].sort()
        is_first_occurrence = arrays.run_start_mask(tokens)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        self.tokens = tokens[is_first_occurrence]
        self.sizes = arrays.row_sums(is_first_occurrence, offsets, np.int64)
        self._block = block

    def addresses(self) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(self._block["doc_id"].to_numpy(), self.sizes), arrays.ranges(
            0, self.sizes
        )

    def entries(self, plan: BucketPlan) -> Columns:
        """Return the shingles to count. Hot keys are known to be frequent and skip the shuffle."""
        needs_count = ~arrays.isin_sorted(plan.crowded, self.tokens)
        tokens, (doc_ids, positions) = self.tokens[needs_count], self.addresses()
        buckets = arrays.assign_buckets(tokens, plan.n_buckets)
        return (
            buckets,
            doc_ids[needs_count],
            positions[needs_count],
            tokens.astype(np.uint32),
        )

    def sets(self, plan: BucketPlan, threshold: Fraction) -> Columns:
        """Return each document's set size, plus its shared tokens if there are enough for a link.

        ``probes`` holds the document's rarest tokens, enough that any linked set must contain one.
        ``anchor`` is a MinHash of the tokens at the same frequency level as the last probe. This
        excludes both document-specific edits and boilerplate, so near-duplicates tend to share it.
        """
        log_counts = unpack_marks(self._block["marks"], self.sizes)
        log_counts[arrays.isin_sorted(plan.crowded, self.tokens)] = _HOT_KEY_THRESHOLD
        offsets = arrays.counts_to_offsets(self.sizes)
        min_overlap = -(-self.sizes * threshold.numerator // threshold.denominator)
        n_probes = arrays.row_sums(log_counts > 0, offsets, np.int64) - min_overlap + 1
        has_id = self._block["doc_id"].is_valid().to_numpy(zero_copy_only=False)

        set_fields = [(None, None, None, None)] * len(self.sizes)
        for row in np.flatnonzero((n_probes > 0) & (self.sizes > 0) & has_id):
            shared_indices = offsets[row] + np.flatnonzero(
                log_counts[offsets[row] : offsets[row + 1]]
            )
            tokens = self.tokens[shared_indices]
            levels = log_counts[shared_indices]
            probes = np.argsort(levels, kind="stable")[: n_probes[row]]
            anchor = tokens.view(np.int64)[np.argmax(levels == levels[probes[-1]])]
            fingerprint = hashlib.blake2b(
                tokens, digest_size=16, salt=self.sizes[row].tobytes()
            )
            set_fields[row] = (
                fingerprint.digest(),
                anchor,
                tokens.tobytes(),
                tokens[probes].tobytes(),
            )
        return self._block["doc_id"], self.sizes, *zip(*set_fields)


def _estimate_log_counts(keys: np.ndarray) -> np.ndarray:
    """Return floor(log2(count)) for each sorted key. Hash collisions can only overestimate it."""
    counts = np.diff(np.flatnonzero(arrays.run_start_mask(keys)), append=len(keys))
    return np.repeat(np.log2(counts).astype(np.uint8), counts)


def _build_token_sets(docs: DataFrame, options: JoinOptions) -> DataFrame:
    texts = select_id_and_text(docs)
    width = options.shingle_words
    threshold = options.exact_threshold
    texts_with_id = texts.filter("doc_id IS NOT NULL")

    def sample_tokens(block: pa.RecordBatch, is_sampled: Sampler) -> np.ndarray:
        shingles = _Shingles(block, width)
        return shingles.tokens[is_sampled(*shingles.addresses())]

    plan = plan_buckets(texts_with_id, sample_tokens, options.bucket_size)
    broadcast_plan = broadcast_value(docs.sparkSession, plan)
    marks = mark_positions(
        texts_with_id,
        lambda block: _Shingles(block, width).entries(broadcast_plan.value),
        _estimate_log_counts,
        np.uint32,
        plan.n_buckets,
    )
    token_sets = map_blocks(
        texts.join(marks, "doc_id", "left"),
        lambda block: _Shingles(block, width).sets(broadcast_plan.value, threshold),
        _SETS_SCHEMA,
    )
    return materialize_to_scratch(token_sets, "sets")


def _map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Call ``func(**row)`` on each row, where a row holds one or two entire groups."""
    build_batch = make_batch_builder(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(
                1, math.floor(len(batch) * (1 << 20) / max(1, batch.nbytes))
            )
            for start in range(0, len(batch), chunk_size):
                results = [
                    func(**row) for row in batch.slice(start, chunk_size).to_pylist()
                ]
                yield build_batch(list(zip(*results)))

    return df.mapInArrow(map_batches, schema)


def _find_hot_anchors(distinct_sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Return the anchors and cores that are too large for one group, with their ``n_parts``."""
    load_factor_exprs = (
        f"count(*) / {options.group_members}, sum(size) / {options.group_tokens}"
    )
    part_counts = summarize(
        distinct_sets, _ANCHOR_KEY, n_parts=f"ceil(greatest({load_factor_exprs}))"
    )
    return materialize_to_scratch(part_counts.filter("n_parts > 1"), "crowds")


def _split_into_parts(token_sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Attach tokens and hash-partition each anchor or core into ``n_parts`` ``members`` lists."""
    contents = token_sets.filter("twin IS NOT NULL").selectExpr(
        "doc_id AS id", "twin", "tokens", "probes"
    )
    return summarize(
        distinct_sets.join(contents, ["id", "twin"]).dropDuplicates(["id", "twin"]),
        [*_ANCHOR_KEY, "pmod(xxhash64(id), coalesce(n_parts, 1)) AS part"],
        members="collect_list(struct(id, twin, copies, size, tokens, probes))",
    )


def _consensus_tokens(anchor: int, members: list[dict]) -> tuple:
    """Return the anchor and the sorted tokens that occur in more than half of the members."""
    member_tokens = np.frombuffer(b"".join(m["tokens"] for m in members), np.int64)
    tokens, counts = np.unique(member_tokens, return_counts=True)
    return anchor, tokens[2 * counts > len(members)]


def _assign_centres(parts: DataFrame, hot_anchors: DataFrame) -> DataFrame:
    """Map each hot ``anchor`` to the largest cluster (``centre``) whose ``consensus`` contains it.

    This regroups near-duplicates whose edits gave them a different anchor. Results are exact for
    any consensus, so each one is computed from only the largest part of its cluster.
    """
    largest_parts = summarize(
        parts, ["anchor"], part="max(struct(size(members.id), part)).part"
    )
    sample_members = parts.join(
        materialize_to_scratch(largest_parts, "fullest"), ["anchor", "part"]
    ).select("anchor", "members")
    consensus_sets = materialize_to_scratch(
        _map_rows(
            sample_members, _consensus_tokens, "centre bigint, consensus array<bigint>"
        ),
        "own",
    )
    candidates = consensus_sets.join(
        hot_anchors.selectExpr("anchor AS centre", "n_parts"), "centre"
    ).selectExpr("explode(consensus) AS anchor", "struct(n_parts, centre) AS offer")
    hot_candidates = candidates.join(hot_anchors, "anchor", "left_semi")
    centres = summarize(hot_candidates, ["anchor"], centre="max(offer).centre")
    return materialize_to_scratch(centres.join(consensus_sets, "centre"), "centres")


def _find_core_members(
    threshold: Fraction, centre: int, consensus: list[int], members: list[dict]
) -> tuple:
    """Find the members close enough to the consensus that any two are guaranteed to link."""
    tokens = np.array(consensus, np.int64)
    overlaps = [
        arrays.isin_sorted(tokens, np.frombuffer(m["tokens"], np.int64)).sum()
        for m in members
    ]
    sizes = np.array([m["size"] for m in members])
    in_core = meets_threshold(
        np.array(overlaps), sizes, len(tokens), (1 + threshold) / 2
    )
    return centre, [m["twin"] for m in compress(members, in_core)]


def _assign_anchors(
    token_sets: DataFrame, distinct_sets: DataFrame, options: JoinOptions
) -> DataFrame:
    """Assign each distinct set its final ``anchor``, ``in_core`` flag and ``n_parts``."""
    initial_assignments = derive(distinct_sets, in_core="false")
    hot_anchors = _find_hot_anchors(initial_assignments, options)
    if hot_anchors.isEmpty():
        return derive(initial_assignments, n_parts="1")
    hot_sets = token_sets.join(hot_anchors, "anchor", "left_semi")
    parts = materialize_to_scratch(
        _split_into_parts(hot_sets, initial_assignments.join(hot_anchors, _ANCHOR_KEY)),
        "parts",
    )
    core_candidates = parts.join(_assign_centres(parts, hot_anchors), "anchor").select(
        "centre", "consensus", "members"
    )
    find_core = partial(_find_core_members, options.exact_threshold)
    cores = _map_rows(core_candidates, find_core, "centre bigint, twins array<binary>")
    assignments = distinct_sets.join(
        cores.selectExpr("centre", "explode(twins) AS twin"), "twin", "left"
    )
    assignments = derive(
        assignments, anchor="coalesce(centre, anchor)", in_core="centre IS NOT NULL"
    )
    assignments = materialize_to_scratch(assignments.drop("centre"), "divided")
    return assignments.join(
        _find_hot_anchors(assignments, options), _ANCHOR_KEY, "left"
    )


def _build_group(
    threshold: Fraction, anchor: int, in_core: bool, members: list[dict]
) -> tuple:
    """Serialize and self-join a group. A self-link represents links among a set's duplicates."""
    ids, copies, sizes = (
        np.array([m[name] for m in members]) for name in ("id", "copies", "size")
    )
    group = TokenGroup.of(
        [np.frombuffer(m["tokens"], np.uint64) for m in members], sizes
    )
    adjacency = group.links_from(group, threshold)
    labels, _ = min_reachable_labels(adjacency | np.eye(len(ids), dtype=bool), ids, ids)
    probes = arrays.distinct(
        np.frombuffer(b"".join(m["probes"] for m in members), np.int64)
    )
    n_links = adjacency @ copies - adjacency.diagonal()
    serialized = group.union.tobytes(), group.holders.tobytes()
    return (
        ids.min(),
        ids,
        copies,
        sizes,
        labels,
        n_links,
        *serialized,
        probes,
        anchor,
        in_core,
    )


def _build_groups(
    token_sets: DataFrame, distinct_sets: DataFrame, options: JoinOptions
) -> DataFrame:
    """Build one group per anchor or core, splitting any that exceed the size limits."""
    parts = _split_into_parts(
        token_sets, _assign_anchors(token_sets, distinct_sets, options)
    ).drop("part")
    build_group = partial(_build_group, options.exact_threshold)
    return materialize_to_scratch(
        _map_rows(parts, build_group, _GROUPS_SCHEMA), "groups"
    )


def _find_candidate_group_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return group pairs from different clusters with a shared probe and compatible set sizes.

    The ``camp`` column identifies a group's cluster. Clusters are paired before being expanded to
    their groups, so pairs within a cluster are never generated.
    """
    group_probes = groups.selectExpr(
        "camp",
        "group_id",
        "array_min(sizes) AS smallest",
        "array_max(sizes) AS largest",
        "explode(probes) AS token",
    )
    cluster_probes = group_probes.select("token", "camp").distinct()
    cluster_pairs = cluster_probes.join(
        cluster_probes.toDF("token", "other"), "token"
    ).filter("camp < other")
    left = cluster_pairs.join(group_probes, ["token", "camp"]).alias("l")
    right = group_probes.withColumnRenamed("camp", "other").alias("r")
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        left.join(right, ["token", "other"])
        .filter(f"l.largest * {denominator} >= r.smallest * {numerator}")
        .filter(f"r.largest * {denominator} >= l.smallest * {numerator}")
        .selectExpr("l.group_id AS a", "r.group_id AS b")
        .distinct()
    )


def _join_group_pair(threshold: Fraction, queries: dict, group: dict) -> tuple:
    """Join two groups and return each linked set's ID, label, reachable label and link count."""
    query_group, target_group = (
        TokenGroup.from_bytes(side["tokens"], side["holders"], side["sizes"])
        for side in (queries, group)
    )
    adjacency = target_group.links_from(query_group, threshold)
    roots = min_reachable_labels(
        adjacency, np.array(queries["labels"]), np.array(group["labels"])
    )
    n_links = np.concatenate(
        [adjacency @ group["copies"], queries["copies"] @ adjacency]
    )
    ids, labels = (np.array(queries[name] + group[name]) for name in ("ids", "labels"))
    return tuple(
        column[n_links > 0] for column in (ids, labels, np.concatenate(roots), n_links)
    )


def _compute_salt_counts(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute ``n_salts`` and estimated total ``work`` per group on each ``side`` of the pairs."""
    endpoints = pairs.selectExpr("stack(2, 'a', a, 'b', b) AS (side, group_id)")
    degrees = summarize(endpoints, ["side", "group_id"], n_pairs="count(*)")
    salt_counts = degrees.join(
        groups.select("group_id", "sizes"), "group_id"
    ).selectExpr(
        "side",
        "group_id",
        f"ceil(sqrt(n_pairs / {_UNSALTED_PAIRS})) AS n_salts",
        f"n_pairs * aggregate(sizes, {_TOKENS_PER_OPENING}L, (n, more) -> n + more) AS work",
    )
    return materialize_to_scratch(salt_counts, "salts")


def _with_group_contents(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each pair's group IDs ``a`` and ``b`` with their contents, ``queries`` and ``group``.

    Pair rows are tiny until the contents are joined in, so Spark cannot detect the skew from a hot
    group. Each group's salt count therefore scales with the square root of its pair count, which
    bounds both the replicas that one task creates and the pairs that each replica serves.
    """
    pairs = materialize_to_scratch(pairs, "pairs")
    salt_counts = _compute_salt_counts(pairs, groups)
    total_work = salt_counts.selectExpr("coalesce(sum(work), 1)").first()[0]
    n_tasks = min(math.ceil(total_work / _TOKENS_PER_TASK), MAX_PARTITIONS)

    salted_groups = {}
    for side, other_side, alias in (("a", "b", "queries"), ("b", "a", "group")):
        side_salts = salt_counts.filter(f"side = '{side}'").selectExpr(
            f"group_id AS {side}", "n_salts"
        )
        pairs = pairs.join(side_salts, side).selectExpr(
            "* EXCEPT (n_salts)",
            f"pmod(xxhash64({other_side}), n_salts) AS salt_{side}",
        )
        side_groups = groups.withColumnRenamed("group_id", side).join(side_salts, side)
        salted_groups[side, f"salt_{side}"] = side_groups.selectExpr(
            side,
            f"explode(sequence(0, n_salts - 1)) AS salt_{side}",
            f"struct(ids, copies, sizes, labels, tokens, holders) AS {alias}",
        )
    for join_keys, replicas in salted_groups.items():
        repartitioned = replicas.repartition(n_tasks, *join_keys).hint("merge")
        pairs = pairs.repartition(n_tasks, *join_keys).join(
            repartitioned, list(join_keys)
        )
    return pairs.select("queries", "group")


def _links_between(
    pairs: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    pair_results = _map_rows(
        _with_group_contents(pairs, groups),
        partial(_join_group_pair, threshold),
        _LINKS_SCHEMA,
    )
    links = pair_results.selectExpr(
        "inline(arrays_zip(*)) AS (id, label, root, n_links)"
    )
    return materialize_to_scratch(
        summarize(links, ["id", "label", "root"], n_links="sum(n_links)"), "links"
    )


def _merge_labels(links: DataFrame) -> DataFrame:
    """Map each ``label`` to the smallest label connected to it by cross-group links (``merged``)."""
    edges = links.selectExpr("label AS a", "root AS b")
    nodes = materialize_to_scratch(connected_components(edges), "components")
    min_labels = materialize_to_scratch(
        summarize(nodes, ["component"], merged="min(node)"), "smallest"
    )
    return nodes.join(min_labels, "component").selectExpr("node AS label", "merged")


def _links_in_cores(groups: DataFrame) -> DataFrame:
    """Count links within cores, where each set links with every document in the other groups."""
    core_groups = derive(
        groups.filter("in_core"), n_own="aggregate(copies, 0L, (n, more) -> n + more)"
    )
    totals = summarize(
        core_groups, ["anchor"], root="min(group_id)", n_all="sum(n_own)"
    )
    return core_groups.join(
        materialize_to_scratch(totals, "cores"), "anchor"
    ).selectExpr(
        "inline(arrays_zip(ids, labels)) AS (id, label)",
        "root",
        "n_all - n_own AS n_links",
    )


def _all_links(groups: DataFrame, threshold: Fraction) -> DataFrame:
    cluster_expr = "if(in_core, concat('core ', anchor), string(group_id))"
    pairs = _find_candidate_group_pairs(derive(groups, camp=cluster_expr), threshold)
    return _links_between(pairs, groups, threshold).unionByName(_links_in_cores(groups))


def _connecting_links(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a subset of the cross-group links that preserves the connected components.

    Groups that share an anchor are first compared with the one that has the smallest ID. Groups
    whose members then all fall in the same component form a cluster (``camp``) and need no further
    comparison with each other.
    """
    anchor_groups = groups.selectExpr("anchor", "group_id AS b")
    star_pairs = anchor_groups.join(
        summarize(anchor_groups, ["anchor"], a="min(b)"), "anchor"
    ).filter("a < b")
    star_links = _links_between(star_pairs, groups, threshold)
    labels = groups.selectExpr("group_id", "explode(array_distinct(labels)) AS label")
    roots = derive(
        labels.join(_merge_labels(star_links), "label", "left"),
        root="coalesce(merged, label)",
    )
    cluster_expr = (
        "if(min(root) = max(root), string(min(root)), concat('mixed ', group_id))"
    )
    clusters = materialize_to_scratch(
        summarize(roots, ["group_id"], camp=cluster_expr), "camps"
    )
    remaining_pairs = _find_candidate_group_pairs(
        groups.join(clusters, "group_id"), threshold
    )
    return star_links.unionByName(_links_between(remaining_pairs, groups, threshold))


def _find_connected_components(
    docs: DataFrame,
    options: JoinOptions,
    find_links: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    token_sets = _build_token_sets(docs, options)
    distinct_sets = summarize(
        token_sets.filter("twin IS NOT NULL")
        .select("twin", "anchor", "size", "doc_id")
        .distinct(),
        ["twin", "anchor", "size"],
        id="min(doc_id)",
        copies="count(*)",
    )
    distinct_sets = materialize_to_scratch(distinct_sets, "twins")
    groups = _build_groups(token_sets, distinct_sets, options)
    links = find_links(groups, options.exact_threshold)

    results = (
        groups.selectExpr(
            "inline(arrays_zip(ids, labels, n_links)) AS (id, label, inside)"
        )
        .join(summarize(links, ["id"], outside="sum(n_links)"), "id", "left")
        .join(distinct_sets.select("id", "twin"), "id")
        .join(_merge_labels(links), "label", "left")
    )
    results_by_fingerprint = summarize(
        results,
        ["twin"],
        root="min(coalesce(merged, label))",
        n_links="max(inside + coalesce(outside, 0))",
    )
    # Give sets without a fingerprint their own join key to avoid null-key skew in a single task.
    keyed_sets = token_sets.selectExpr(
        "doc_id", "size", "coalesce(twin, binary(string(doc_id))) AS twin"
    )
    return keyed_sets.join(
        materialize_to_scratch(results_by_fingerprint, "results"), "twin", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(n_links > 0, root, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def jaccard_join(docs: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """Link documents whose word shingle sets meet the Jaccard threshold, with no false negatives.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in
    its connected component) and ``n_links`` (the number of other documents it links with).

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle. Null or blank texts have no links. Rows without an ID have no links
    and a null component. Duplicate rows count as one document, and each receives its result. The
    threshold is inclusive. Empty input returns no rows. Each ID should identify one text: different
    texts with the same ID each get a row, but may miss links or share a component.
    """
    return _find_connected_components(docs, options, _all_links)


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of ``jaccard_join``.

    All columns are preserved. Rows with the same ID and text are deduplicated. Apart from that,
    rows with no words or no ID are all kept, since they have no links.
    """
    components = _find_connected_components(docs, options, _connecting_links)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row"))
    dedup_window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy("doc_id")
    return (
        rows.join(
            materialize_to_scratch(duplicate_ids, "duplicates"), "doc_id", "left_anti"
        )
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
        .select("row.*")
    )
