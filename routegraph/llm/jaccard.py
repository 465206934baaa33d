"""Exact Jaccard similarity self-join over word n-gram sets, using prefix trees.

Shingles are sorted in one global order (``shingles``), and texts with overlapping prefixes form candidate
groups (``prefix_groups``). Groups are split into blocks of bounded size. Each tile joins one block with
itself or with another block using a prefix tree (``prefix_tree``).

Identical texts are treated as a single member, identified by their ``digest``. The shorter ``key`` is only
used for routing, so a key collision costs an extra comparison but does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from routegraph.llm.prefix_groups import (
    SimilarityConfig,
    compute_prefix_stats,
    build_group_members,
)
from routegraph.llm.prefix_tree import label_connected_components, find_similar_pairs
from routegraph.llm.rival_families import (
    FAMILY,
    find_bridge_candidates,
    find_competing_clusters,
)
from routegraph.llm.shingles import build_shingle_order
from routegraph.llm.tasks import broadcast_model, text_or_empty
from routegraph.operators.components import weak_component_leaders
from routegraph.plans.joins import skew_join, union_all
from routegraph.plans.layout import partition_count
from routegraph.plans.ordering import top_k_per_group
from routegraph.plans.scratch import (
    checkpoint,
    checkpoint_with_count,
    discard,
    checkpoint_with_metrics,
    spill,
)

# Number of members replicated to every block of their group, to connect components across blocks.
_N_PIVOTS = 8
# A cluster gets dedicated blocks if it fills more than this fraction of a block; the rest are pooled under one label.
_LEAST_FAMILY_SHARE, _POOLED = 0.25, ""
# Shared label for a group's competing clusters when they are compared, as one cluster, with its other members.
_ALL_COMPETING = "rivals"
# Fixed cost of processing one text in a tile, however short, measured in shingles.
_COST_PER_MEMBER = 200

# Builds a tile's output from its rows, their shingle set sizes and the matching pairs ``(i, j, overlap)``.
_TileReporter = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def _text_digest() -> Column:
    return substring(sha2(text_or_empty(), 256), 1, 32).alias("digest")


def _report_components(
    tile: pa.Table, sizes: np.ndarray, pairs: np.ndarray
) -> pa.Table:
    labels = tile["digest"].take(label_connected_components(len(sizes), pairs))
    return tile.select(
        ["group", "key", "n_shingles", "n_blocks", "digest"]
    ).append_column("label", labels)


def _report_links(tile: pa.Table, sizes: np.ndarray, pairs: np.ndarray) -> pa.Table:
    left, right, overlap = pairs.T
    jaccard = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        {
            "left": tile["digest"].take(left),
            "right": tile["digest"].take(right),
            "jaccard": jaccard,
        }
    )


class _CandidateGroups:
    """Groups of potentially similar texts. As a context manager, frees its intermediate tables on exit.

    Attributes:
        rows: ``(doc_id, key, digest, n_shingles)`` for every input row; remains readable after exit.
        members: ``(group, key, n_shingles, n_blocks)``.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        keyed = docs.select(
            "doc_id",
            text_or_empty(),
            xxhash64(text_or_empty()).alias("key"),
            _text_digest(),
        )
        self._similarity = similarity
        self._order = broadcast_model(
            docs.sparkSession,
            build_shingle_order(keyed, similarity.width, similarity.max_frequent),
        )
        self.rows = spill(compute_prefix_stats(keyed, self._order, similarity))
        self.members = build_group_members(keyed, self.rows, self._order, similarity)
        total_cost = F.sum(col("n_shingles") + _COST_PER_MEMBER)
        n_keys, self._work = self.members.agg(
            count_distinct("key"), coalesce(total_cost, lit(0))
        ).first()
        member_texts = skew_join(
            keyed, self.members.select("key").distinct(), "key", "left_semi", n_keys
        )
        self._texts = spill(member_texts.select("key", "digest", "text").distinct())

    def narrow(self, members: DataFrame, n_members: int) -> None:
        """Filter the stored texts to ``members``, so that later joins do not shuffle the rest."""
        member_texts = skew_join(
            self._texts, members.select("key").distinct(), "key", "left_semi", n_members
        )
        old_texts, self._texts = self._texts, spill(member_texts)
        discard(old_texts)

    def join(self, tiled: DataFrame, reporter: _TileReporter, schema: str) -> DataFrame:
        """Run the similarity join on the member texts within each tile ``(group, low, high)``."""
        shingle_order = self._order
        threshold = self._similarity.ratio
        tile_key = ["group", "low", "high"]

        def join_tile(tile: pa.Table) -> pa.Table:
            is_right = (tile["block"].to_numpy() == tile["high"][0].as_py()) | (
                tile["low"][0] == tile["high"][0]
            )
            tile = tile.take(np.lexsort((tile["key"].to_numpy(), is_right)))
            shingles, bounds = shingle_order.value.sets(tile["text"].combine_chunks())
            n_left = np.count_nonzero(~is_right) % len(tile)
            return reporter(
                tile,
                np.diff(bounds),
                find_similar_pairs(shingles, bounds, threshold, n_left),
            )

        n_partitions = partition_count(tiled.sparkSession, self._work)
        tiles = (
            skew_join(tiled, self._texts, "key")
            .repartition(n_partitions, *tile_key)
            .groupBy(*tile_key)
        )
        return tiles.applyInArrow(join_tile, schema)

    def single_blocks(self, members: DataFrame) -> DataFrame:
        """Build one self-join tile per block, replicating the group's pivots to each."""
        assigned = members.withColumn(
            "block", pmod(F.hash("key", "n_blocks"), col("n_blocks"))
        )
        pivots = top_k_per_group(
            assigned.filter(col("n_blocks") > 1), _N_PIVOTS, ["group"], ["key"]
        ).drop("rank")
        pivot_replicas = pivots.withColumn(
            "low", explode(sequence(lit(0), col("n_blocks") - 1))
        )
        tiled = assigned.withColumn("low", col("block")).unionByName(
            pivot_replicas.filter("low != block")
        )
        return tiled.withColumn("high", col("low"))

    def delegates(self, labelled: DataFrame) -> DataFrame:
        """Return one representative per non-singleton component of a multi-block group, in the ``members`` schema."""
        representative = F.max(
            when(col("digest") == col("label"), struct("key", "n_shingles"))
        ).alias("own")
        components = (
            labelled.filter("n_blocks > 1")
            .groupBy("group", "label")
            .agg(representative, count("*").alias("size"))
        )
        representatives = components.filter("size > 1").select("group", "own.*")
        block_counts = representatives.groupBy("group").agg(
            self._similarity.n_blocks().alias("n_blocks")
        )
        return skew_join(representatives, block_counts, "group")

    def meetings(self, members: DataFrame) -> Iterator[DataFrame]:
        """Yield member tables whose ``block_pairs`` together cover every link between clusters.

        Competing clusters are compared in full with the rest of their group, but with each other only through
        their bridge candidates. Each table is valid only until the iterator advances.
        """
        competing, n_competing = checkpoint_with_count(
            find_competing_clusters(members, self._similarity)
        )
        if n_competing:
            flagged = skew_join(members, competing, FAMILY, "left", n_competing)
            is_competing = col("n_own").isNotNull()
            yield flagged.withColumn(
                "family", when(is_competing, _ALL_COMPETING).otherwise(col("family"))
            ).drop("n_own")
            bridges = find_bridge_candidates(
                flagged.filter(is_competing),
                self._texts,
                self._order,
                self._similarity.ratio,
            )
            yield skew_join(members, bridges, ["group", "key"], "left_semi")
            discard(bridges)
        else:
            yield members
        discard(competing)

    def block_pairs(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair in a group, except pairs within the same large cluster (``family``).

        A cluster that fills enough of a block gets dedicated blocks, which are never paired with each other.
        All other members, such as those with a null ``family``, are pooled.
        """
        n_blocks = self._similarity.n_blocks
        cluster_key = ["group", "family"]
        members = members.withColumn("family", coalesce("family", lit(_POOLED)))
        size_flags = members.groupBy(*cluster_key).agg(
            (n_blocks(_LEAST_FAMILY_SHARE) > 1).alias("is_large")
        )
        cluster_label = when(col("is_large"), col("family")).otherwise(_POOLED)
        members = skew_join(members, size_flags, cluster_key).withColumn(
            "family", cluster_label
        )

        group_window = Window.partitionBy("group")
        n_cluster_blocks = col("n_own")
        first_block = col("first")
        spans = {
            "first": F.sum(n_cluster_blocks).over(group_window.orderBy("family"))
            - n_cluster_blocks,
            "n_all": F.sum(n_cluster_blocks).over(group_window),
        }
        with_spans = skew_join(
            members,
            members.groupBy(*cluster_key)
            .agg(n_blocks().alias("n_own"))
            .withColumns(spans),
            cluster_key,
        )
        n_skipped = when(col("family") == _POOLED, 0).otherwise(n_cluster_blocks)
        partner_index = explode(sequence(lit(0), col("n_all") - n_skipped - 1))
        paired = with_spans.filter(col("n_all") > n_skipped).withColumn(
            "other", partner_index
        )
        block = first_block + pmod(F.hash("key"), n_cluster_blocks)
        partner = col("other") + when(col("other") >= first_block, n_skipped).otherwise(
            0
        )
        return paired.withColumns(
            {
                "block": block,
                "low": least(block, partner),
                "high": greatest(block, partner),
            }
        )

    def __enter__(self) -> _CandidateGroups:
        return self

    def __exit__(self, *exc_info: object) -> None:
        discard(self.members)
        discard(self._texts)


def _links(labelled_dfs: list[DataFrame]) -> DataFrame:
    return (
        union_all(labelled_dfs)
        .select("digest", "label")
        .toDF("src", "dst")
        .filter("src != dst")
        .distinct()
    )


def _with_cluster_labels(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """Label each member with its connected component in ``links`` as ``family``; null on a key collision."""
    with_leaders = skew_join(
        labelled,
        weak_component_leaders(links).toDF("digest", "leader"),
        "digest",
        "left",
    )
    cluster_label = when(F.min("digest") == F.max("digest"), F.min("leader"))
    return with_leaders.groupBy("group", "key", "n_shingles", "n_blocks").agg(
        cluster_label.alias("family")
    )


def _find_spanning_links(groups: _CandidateGroups) -> DataFrame:
    """Return a sparse set of ``(src, dst)`` digest links with the same connected components as the full set.

    Each block is self-joined first. The join is then repeated on the component representatives for as long as
    each round halves their number, which connects every large cluster of near-duplicates in linear time. Only
    members of different clusters remain to be compared, and for large clusters a bound prunes the candidates
    (see the ``rival_families`` module).
    """
    schema = "group bigint, key bigint, n_shingles bigint, n_blocks bigint, digest string, label string"
    is_split = col("n_blocks") > 1
    members = groups.members
    labelled_dfs = []
    prev_n_split = inf
    while True:
        joined = groups.join(groups.single_blocks(members), _report_components, schema)
        labelled, metrics = checkpoint_with_metrics(
            joined, count_if(is_split).alias("split")
        )
        labelled_dfs.append(labelled)
        if not 0 < metrics["split"] <= prev_n_split / 2:
            break
        if len(labelled_dfs) == 1:
            groups.narrow(labelled.filter(is_split), metrics["split"])
        members = groups.delegates(labelled)
        prev_n_split = metrics["split"]
    if len(labelled_dfs) > 1:
        split_members = labelled_dfs[0].filter(is_split)
        members = checkpoint(
            _with_cluster_labels(
                split_members, _links([split_members, *labelled_dfs[1:]])
            )
        )
        for candidates in groups.meetings(members):
            labelled_dfs.append(
                checkpoint(
                    groups.join(
                        groups.block_pairs(candidates), _report_components, schema
                    )
                )
            )
        discard(members)
    links = checkpoint(_links(labelled_dfs))
    for df in labelled_dfs:
        discard(df)
    return links


def _compute_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's id and digest (``own``), ``n_shingles``, and its component's ``first`` member and size."""
    with _CandidateGroups(docs, similarity) as groups:
        links = _find_spanning_links(groups)
    rows = skew_join(
        groups.rows,
        weak_component_leaders(links).toDF("digest", "leader"),
        "digest",
        "left",
    )
    doc_key = struct("doc_id", "digest")
    leader = coalesce("leader", "digest")
    rows = checkpoint(
        rows.select(doc_key.alias("own"), "n_shingles", leader.alias("leader"))
    )
    discard(links)
    discard(groups.rows)
    min_doc_key = F.min(struct(col("own.doc_id").isNull(), "own"))["own"]
    components = rows.groupBy("leader").agg(
        min_doc_key.alias("first"), count("*").alias("size")
    )
    has_words = col("n_shingles") > 0
    return skew_join(rows, components, "leader").select(
        "own",
        "n_shingles",
        when(has_words, col("first")).otherwise(col("own")).alias("first"),
        when(has_words, col("size")).otherwise(1).alias("component_size"),
    )


def find_near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.
    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are identified by a 58-bit
    hash. A text shorter than the shingle width forms a single shingle. The threshold is inclusive.

    A null text or one without words has no shingles and no links. Duplicate rows count as separate
    documents. Rows with a null id are linked like any other, and a component containing only such rows
    has a null id. Other columns are ignored, and empty input produces empty output.
    """
    component_id = col("first.doc_id").alias("component_id")
    return _compute_components(docs, similarity).select(
        "own.doc_id", "n_shingles", component_id, "component_size"
    )


def find_similar_texts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links ``(left, right, jaccard)`` between distinct texts, and ``(doc_id, digest, n_shingles)``.

    Links identify texts by digest, smaller first, so exact duplicates add no links. The number of links is
    quadratic in the size of a near-duplicate cluster; ``find_near_duplicate_components`` avoids enumerating
    them, and documents how edge cases are handled.
    """
    with _CandidateGroups(docs, similarity) as groups:
        tiled = groups.block_pairs(groups.members.withColumn("family", lit(_POOLED)))
        links = groups.join(
            tiled, _report_links, "left string, right string, jaccard double"
        )
        sorted_endpoints = {
            "left": least("left", "right"),
            "right": greatest("left", "right"),
        }
        links = checkpoint(links.withColumns(sorted_endpoints).distinct())
    return links, groups.rows.select("doc_id", "digest", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of ``find_near_duplicate_components``.

    If several rows share that id, or none has an id, one row with the smallest text digest is kept.
    """
    duplicates = _compute_components(docs, similarity).filter(col("component_size") > 1)
    row_counts = duplicates.groupBy(
        "own", (col("own") == col("first")).alias("stays")
    ).count()
    # A retained row that occurs only once needs no deduplication, just like a singleton component.
    to_deduplicate, metrics = checkpoint_with_metrics(
        row_counts.filter("not stays or count > 1"),
        count("*").alias("all"),
        count_if("stays").alias("repeated"),
    )
    rows = docs.select(
        struct("doc_id", _text_digest()).alias("own"), struct("*").alias("row")
    )
    deduplicated = skew_join(rows, to_deduplicate, "own", "left_anti", metrics["all"])
    if metrics["repeated"]:
        exact_duplicates = skew_join(
            rows,
            to_deduplicate.filter("stays"),
            "own",
            "left_semi",
            metrics["repeated"],
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["own"])
        )
    return deduplicated.select("row.*")
