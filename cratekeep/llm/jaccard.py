"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

1. Documents with identical shingle sets are deduplicated, and similar sets are assigned to groups of bounded size.
2. The matrix has one entry per token in the union of a group's sets. Probing it with the rarest tokens of a group's
   members yields the candidate groups that could contain a match.
3. A member's overlap with a candidate group's union gives an upper bound on its similarity to every set in that
   group, so only members whose bound meets the threshold are verified against it.
4. Verification emits link counts and a spanning forest rather than individual pairs, and the forests are merged into
   connected components.

Grouping affects only performance, and exact duplicates add no cost. Connecting n distinct near-duplicates verifies
about n / 256 groups. Counting their links costs the same if they are so similar to the original that they must form
a clique. Less similar duplicates go into separate groups. Only those groups have to be compared with every other
group in their family, and that work is distributed across all tasks.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from cratekeep.functions.sql import columns
from cratekeep.llm import batches
from cratekeep.llm.scratch import stored
from cratekeep.llm.shingles import build_shingle_sets
from cratekeep.llm.token_groups import (
    GROUP_TYPE,
    GroupMember,
    TokenGroup,
    propagate_min_labels,
    partition,
)
from cratekeep.operators.graphs import connected_components
from cratekeep.operators.skew import HotKeys, skew_join

_SIZE_AGGREGATES = ("min(size) AS size", "max(greatest_partner) AS greatest_partner")

# Any probe can trigger verification of a group pair, which costs about as much as joining this many ordinary rows.
_PAIR_WEIGHT = "500"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``n_shingles``, ``component_id`` and ``n_links`` per ``doc_id``.

    Two documents are linked if the exact Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the minimum id in the document's connected component. Disabling ``count_links`` gives the same
    components but omits ``n_links``.

    A text that is null or has no words has an empty set and no links. Rows are deduplicated by id, keeping the maximum
    text, and rows with a null id are dropped. Each text is shingled by a single task, so a very long one needs about
    15 times its size in memory. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = stored(build_shingle_sets(docs, shingle_words, min_similarity))
    linkable_sets = shingle_sets.where("digest IS NOT NULL")
    distinct_sets = stored(
        linkable_sets.groupBy("digest", "lowest").agg(
            *columns("min(doc_id) AS set_id", "count(*) AS copies")
        )
    )
    groups = stored(_build_groups(distinct_sets, linkable_sets, min_similarity))
    probes = stored(_explode_probes(groups, min_similarity))
    hot_tokens = HotKeys.of(probes, "token", weight=_PAIR_WEIGHT)
    verified_links = (
        _verify_pairs_for_link_counts if count_links else _verify_pairs_for_components
    )(groups, probes, hot_tokens, min_similarity)

    set_components = (
        groups.selectExpr(
            "inline(arrays_zip(group.set_ids, group.roots, links)) AS (set_id, root, inside)"
        )
        .join(_find_components(verified_links), "root", "left")
        .join(
            verified_links.groupBy("set_id").agg(F.sum("links").alias("outside")),
            "set_id",
            "left",
        )
        .join(distinct_sets, "set_id")
        .selectExpr(
            "digest",
            "coalesce(component, root) AS component_id",
            "inside + coalesce(outside, 0) AS n_links",
        )
    )
    clustered_docs = HotKeys.of(distinct_sets, "digest", weight="copies").join(
        linkable_sets, set_components, "digest", by="doc_id"
    )
    singletons = shingle_sets.where("digest IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id", "0L AS n_links"
    )
    components = clustered_docs.select(singletons.columns).unionByName(singletons)
    return components if count_links else components.drop("n_links")


def _build_groups(
    distinct_sets: DataFrame, linkable_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Group similar sets, returning ``group_id``, ``group`` and each member's intra-group ``links`` per document.

    A set's ``family`` is the most frequent of its lowest tokens, so near-duplicates share a family even when an edit
    introduces a lower token. Range partitioning spreads a very large family across many tasks.
    """
    lowest_tokens = distinct_sets.selectExpr("set_id", "explode(lowest) AS token")
    families = (
        skew_join(
            lowest_tokens, lowest_tokens.groupBy("token").count(), "token", by="set_id"
        )
        .groupBy("set_id")
        .agg(*columns("max_by(token, struct(count, -token)) AS family"))
    )
    sort_keys = ("family", "lowest", "set_id")
    members = families.join(distinct_sets, "set_id").join(
        linkable_sets.selectExpr("doc_id AS set_id", "tokens"), "set_id"
    )
    members = (
        members.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*GroupMember._fields)
    )

    def build_partition_groups(record_batches):
        rows = (row for batch in record_batches for row in zip(*batch.columns))
        member_iter = (
            GroupMember(
                *(scalar.as_py() for scalar in row[:3]),
                np.frombuffer(row[3].as_py(), np.int64),
            )
            for row in rows
        )
        buffered_rows, buffered_bytes = [], 0
        for group in partition(member_iter, threshold):
            adjacency = group.links_to(group, threshold)
            group.roots = propagate_min_labels(adjacency, group.set_ids, group.set_ids)[
                0
            ]
            buffered_rows.append(
                (group.set_ids[0], group.to_cell(), adjacency @ group.copies - 1)
            )
            if (
                buffered_bytes := buffered_bytes + group.tokens.nbytes
            ) > batches.SLICE_BYTES:
                yield zip(*buffered_rows)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield zip(*buffered_rows)

    return batches.map_batches(
        members,
        build_partition_groups,
        f"group_id long, group {GROUP_TYPE}, links array<long>",
    )


def _explode_probes(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the token-group matrix entries selected by ``TokenGroup.probes``, with one row per entry and ``root``."""
    matrix = groups.selectExpr("group_id", "explode(group.tokens) AS token")
    shared_tokens = stored(
        matrix.groupBy("token")
        .agg(count("*").alias("frequency"))
        .where("frequency > 1")
    )
    shared_by_group = (
        HotKeys.of(shared_tokens, "token", weight="frequency")
        .join(matrix, shared_tokens, "token", by="group_id")
        .groupBy("group_id")
        .agg(*columns("collect_list(struct(token, frequency)) AS shared"))
    )

    def select_probes(record_batches):
        for batch in record_batches:
            probe_arrays = []
            for group_id, group_struct, shared_entries in zip(
                batch["group_id"].to_numpy(), batch["group"], batch["shared"]
            ):
                group = TokenGroup.from_cell(group_struct)
                tokens, counts = (
                    column.to_numpy() for column in shared_entries.values.flatten()
                )
                frequencies = np.ones(len(group.tokens), np.int64)
                frequencies[np.searchsorted(group.tokens, tokens)] = counts
                probe_arrays += (
                    np.insert(probe_array, 0, group_id, axis=0)
                    for probe_array in group.probes(frequencies, threshold)
                )
            if probe_arrays:
                yield np.hstack(probe_arrays)

    schema = "group_id long, token long, frequency long, root long, size long, greatest_partner long"
    member_probes = batches.map_batches(
        groups.drop("links").join(shared_by_group, "group_id"), select_probes, schema
    )
    return member_probes.groupBy("token", "frequency", "group_id", "root").agg(
        *columns(*_SIZE_AGGREGATES)
    )


def _find_candidate_pairs(probes: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the group pairs with members that share a probe token, pass the size filter and differ in ``cluster``.

    At least one of the two members is outside the token's largest cluster, so that cluster is never self-joined.
    """
    cluster_sizes = probes.groupBy("token", "cluster").count()
    largest_clusters = cluster_sizes.groupBy("token").agg(
        *columns("max_by(cluster, struct(count, cluster)) AS largest")
    )
    minority_probes = stored(
        hot.join(probes, largest_clusters, "token", by="root").where(
            "cluster <> largest"
        )
    )

    agg_exprs = columns(
        *_SIZE_AGGREGATES,
        "if(min(cluster) = max(cluster), min(cluster), NULL) AS cluster",
    )
    left, right = (
        df.groupBy("token", "frequency", "group_id").agg(*agg_exprs)
        for df in (minority_probes, probes)
    )
    right = right.selectExpr(
        "token", "struct(group_id, size, greatest_partner, cluster) AS other"
    )
    joined = HotKeys.of(left, "token", weight="frequency").join(
        left, right, "token", by="group_id", expanding=True
    )
    size_filtered = joined.where(
        "size <= other.greatest_partner AND other.size <= greatest_partner"
    )
    return _deduplicate_pairs(
        size_filtered.where("(cluster = other.cluster) IS NOT TRUE"), "other.group_id"
    )


def _deduplicate_pairs(pairs: DataFrame, other: str) -> DataFrame:
    ordered = pairs.selectExpr(
        f"least(group_id, {other}) AS one_id",
        f"greatest(group_id, {other}) AS other_id",
    )
    return ordered.where("one_id < other_id").distinct()


def _verify_pairs_for_components(
    groups: DataFrame, probes: DataFrame, hot: HotKeys, threshold: Fraction
) -> DataFrame:
    """Verify only the group pairs that can change the connected components.

    Each group is first compared with the hub of each of its probe tokens. The hub is the group whose member has the
    fewest rarer tokens, as is typical for the original of many near-duplicates. After that pass, a token can merge
    components only through members outside its largest component.
    """
    hub_expr = "max_by(group_id, struct(greatest_partner / size, group_id)) AS hub"
    hubs = probes.groupBy("token").agg(
        *columns(hub_expr, "min(size) AS least_size", "count(*) AS holders")
    )
    candidate_probes = stored(
        hot.join(probes, hubs, "token", by="root").where(
            "holders > 1 AND greatest_partner >= least_size"
        )
    )
    hub_pairs = _deduplicate_pairs(candidate_probes, "hub")
    hub_links = _open(groups, hub_pairs, threshold)

    labelled_probes = candidate_probes.join(
        _find_components(hub_links), "root", "left"
    ).withColumn("cluster", coalesce("component", "root"))
    return hub_links.unionByName(
        _open(
            groups,
            _find_candidate_pairs(labelled_probes, hot).subtract(hub_pairs),
            threshold,
        )
    )


def _verify_pairs_for_link_counts(
    groups: DataFrame, probes: DataFrame, hot: HotKeys, threshold: Fraction
) -> DataFrame:
    """Return all inter-group links in the ``_open`` schema. Links within a clique are counted without verification."""
    clique_groups = stored(_find_cliques(groups, probes, hot, threshold))
    clique_totals = clique_groups.groupBy("centre_id").agg(
        *columns("min(root) AS reached", "sum(documents) AS total")
    )
    clique_groups = stored(
        skew_join(
            clique_groups,
            clique_totals,
            "centre_id",
            by="group_id",
            weight="size(set_ids)",
        )
    )
    clique_links = clique_groups.selectExpr(
        "explode(set_ids) AS set_id", "root", "reached", "total - documents AS links"
    )

    labelled_probes = probes.join(
        clique_groups.select("group_id", "reached"), "group_id", "left"
    )
    labelled_probes = labelled_probes.withColumn(
        "cluster", coalesce("reached", "group_id")
    )
    return clique_links.unionByName(
        _open(groups, _find_candidate_pairs(labelled_probes, hot), threshold)
    )


def _find_cliques(
    groups: DataFrame, probes: DataFrame, hot: HotKeys, threshold: Fraction
) -> DataFrame:
    """Return the groups that are close enough to their centre's core to form a clique (``TokenGroup.surrounds``).

    A group's centre is the largest group that shares one of its probe tokens. All sets with the same ``centre_id`` are
    pairwise linked. The result includes each group's ``set_ids``, ``root`` and ``documents`` count.
    """
    group_tokens = probes.select("token", "group_id")
    group_sizes = groups.selectExpr(
        "group_id", "struct(size(links), group_id) AS centre"
    )
    largest_by_token = (
        group_tokens.join(group_sizes, "group_id")
        .groupBy("token")
        .agg(F.max("centre").alias("centre"))
    )
    candidate_centres = hot.join(group_tokens, largest_by_token, "token", by="group_id")
    centres = stored(
        candidate_centres.groupBy("group_id").agg(
            *columns("max(centre).group_id AS centre_id")
        )
    )

    def filter_clique_groups(record_batches):
        for batch in record_batches:
            rows = []
            for struct_pair in zip(batch["group"], batch["centre"]):
                group, centre = map(TokenGroup.from_cell, struct_pair)
                if group.surrounds(centre.core(), threshold):
                    set_ids = group.set_ids
                    rows.append(
                        (
                            set_ids[0],
                            centre.set_ids[0],
                            set_ids,
                            group.roots[0],
                            group.copies.sum(),
                        )
                    )
            if rows:
                yield zip(*rows)

    hot_centres = HotKeys.of(centres, "centre_id", weight=_PAIR_WEIGHT)
    centre_lookup = groups.selectExpr("group_id AS centre_id", "group AS centre")
    joined = hot_centres.join(
        centres.join(groups, "group_id"),
        centre_lookup,
        "centre_id",
        by="group_id",
        expanding=True,
    )
    schema = (
        "group_id long, centre_id long, set_ids array<long>, root long, documents long"
    )
    return batches.map_batches(
        joined.select("group", "centre"), filter_clique_groups, schema
    )


def _find_components(verified_links: DataFrame) -> DataFrame:
    return connected_components(
        verified_links.selectExpr("root AS a", "reached AS b")
    ).withColumnRenamed("node", "root")


def _open(groups: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidate group pairs, returning one row per pair and linked set.

    Each row has the ``set_id``, its ``root``, the minimum reachable root (``reached``) and its number of ``links``.
    """

    def verify_pairs(record_batches):
        for batch in record_batches:
            link_columns = []
            for struct_pair in zip(batch["one"], batch["other"]):
                group_pair = left, right = [
                    TokenGroup.from_cell(group_struct) for group_struct in struct_pair
                ]
                adjacency = left.links_to(right, threshold)
                link_counts = (adjacency @ right.copies, left.copies @ adjacency)
                for group, min_roots, n_links in zip(
                    group_pair,
                    propagate_min_labels(adjacency, left.roots, right.roots),
                    link_counts,
                ):
                    link_columns.append(
                        [
                            column[n_links > 0]
                            for column in (
                                group.set_ids,
                                group.roots,
                                min_roots,
                                n_links,
                            )
                        ]
                    )
            yield map(np.concatenate, zip(*link_columns))

    joined = pairs = stored(pairs)
    for side, opposite_side in (("one", "other"), ("other", "one")):
        group_lookup = groups.selectExpr(f"group_id AS {side}_id", f"group AS {side}")
        hot_groups = HotKeys.of(pairs, f"{side}_id", weight=_PAIR_WEIGHT)
        joined = hot_groups.join(
            joined, group_lookup, f"{side}_id", by=f"{opposite_side}_id", expanding=True
        )
    schema = "set_id long, root long, reached long, links long"
    return stored(
        batches.map_batches(joined.select("one", "other"), verify_pairs, schema)
    )
