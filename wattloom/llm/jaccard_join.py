"""Exact n-gram Jaccard similarity self-join using R-trees over count vectors.

1. Deduplicate identical shingle sets, keeping one representative of each.
2. Assign representatives to *cells* so that every similar pair shares at least one. Cells are keyed
   by the *leader* (minimum document id) of each shared prefix shingle and by a size level.
3. Split cells into blocks of bounded size. A *tile* is a single block or a pair of blocks. Each
   tile indexes one block's count vectors in an R-tree and probes it with the other block.
4. Fetch and verify texts only for the candidate pairs that pass the overlap bound.

Pairs are shuffled as per-tile adjacency lists, never as rows with two texts. When clustering, a
large cell is first matched within each block, and its largest component is then compared only with
the remaining members. The cost of a very large near-duplicate group is therefore linear in its size
rather than quadratic.

As the corpus grows, more of a set's shingles also occur in other texts, so near duplicates share
more cells. To avoid redundant comparisons, each set has a *home*, the most frequent leader among
its shared rare shingles, and sets with the same home are compared only there. A set is also pruned
from the cells where it shares the fewest shingles, provided that no match can be lost.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from wattloom.llm.components import connected_components
from wattloom.llm.count_tree import CountTree, is_similar
from wattloom.llm.frames import (
    KEY_FIELD,
    Scratch,
    nest_columns,
    broadcast_if_small,
    document_key,
    stored,
    unnest_columns,
)
from wattloom.llm.shingles import Similarity, unpack_count_vector, compute_signatures
from wattloom.llm.tasks import map_groups
from wattloom.llm.words import find_sorted

BLOCK_SETS = 128
_BLOCK_SHINGLES = 1 << 18
_CELL_KEYS = ["leader", "level"]
_TILE_KEYS = [*_CELL_KEYS, "indexed", "probing"]


def _size_level(size: str) -> str:
    return f"length(bin({size})) - 1"


def _representatives(signatures: DataFrame) -> DataFrame:
    valid_signatures = signatures.filter("key.id IS NOT NULL AND size > 0")
    return valid_signatures.groupBy("digest").agg(F.min("key").alias("key"))


def _candidates(signatures: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the representatives that pass the prefix filter, with their leaders.

    `found` holds the leaders of rare shingles, computed with a window function and sorted by
    shingle count so that the set's home is last. The `leaders` of common shingles are precomputed.

    Two similar sets share at least as many rare prefix shingles as either set's `needed`. If each
    prunes leaders covering fewer than half that many, both still retain a common leader.
    """
    shingle_window = Window.partitionBy("shingle")
    shared_counts = (
        signatures.filter("key.id IS NOT NULL")
        .select("key.id", explode("rare").alias("shingle"))
        .withColumns(
            {
                "leader": F.min("id").over(shingle_window),
                "holders": count("*").over(shingle_window),
            }
        )
        .filter("holders > 1")
        .groupBy("id", "leader")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("n_shared"),
            sort_array(collect_list(struct("count", "leader"))).alias("shares"),
        )
    )
    # Counts are sorted ascending, so `(at + 1) * share.count` is an upper bound on the prefix sum.
    retained_shares = expr(
        "filter(shares, (share, at) -> 2 * (at + 1) * share.count >= needed)"
    )
    return (
        signatures.select(
            "key.id", "key", "size", "counts", "needed", "leaders", "n_common"
        )
        .join(shared_counts, "id", "left")
        .filter("coalesce(n_shared, 0) >= needed")
        .join(representatives, "key", "semi")
        .withColumn("found", coalesce(retained_shares["leader"], array()))
        .drop("id", "needed", "n_shared", "shares")
        .dropDuplicates(["key"])
    )


def _assign_cells(
    candidates: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Assign each set to its leaders' cells, at every size level where it could match.

    A pair is compared at the smaller set's level, so cells containing only higher-level sets are
    dropped. Similar sets that are co-located only by a common shingle share no rare shingle, so
    such a set is also dropped if it has too few common shingles to match even the cell's smallest
    set. A set with no shared rare shingles treats each of its cells as its `home`.
    """
    levels_expr = f"sequence({_size_level(f'(size * {min_percent} + 99) div 100')}, {_size_level('size')})"
    with_leaders = candidates.selectExpr(
        "*", "explode(array_union(found, leaders)) AS leader"
    )
    assignments = with_leaders.selectExpr(
        "key",
        "size",
        "leader",
        "coalesce(try_element_at(found, -1), leader) AS home",
        f"explode({levels_expr}) AS level",
        "if(array_contains(found, leader), size, n_common) AS max_overlap",
    )
    smallest_sets = assignments.groupBy(*_CELL_KEYS).agg(
        F.min(struct("size", "key")).alias("smallest")
    )
    smallest_sets = scratch.table(
        smallest_sets.filter(f"level = {_size_level('smallest.size')}")
    )
    can_match = is_similar(
        col("max_overlap"), col("size"), col("smallest.size"), min_percent
    )
    members = assignments.join(smallest_sets, _CELL_KEYS).filter(can_match)
    members = members.selectExpr(
        *_CELL_KEYS, "key", "size", "home", "key = smallest.key AS is_hub"
    )
    return scratch.table(members)


def _find_candidate_cells(members: DataFrame) -> DataFrame:
    """Return `n_sets` for each cell with a pair that does not share a home in another cell."""
    is_needed = expr("min(home) < max(home) OR min(home) = leader")
    cells = members.groupBy(*_CELL_KEYS).agg(
        count("*").alias("n_sets"), is_needed.alias("is_needed")
    )
    return cells.filter("n_sets > 1 AND is_needed").drop("is_needed")


def _n_blocks(n_sets_expr: str, block_sets: int) -> str:
    """Return SQL for the block count. Long texts get fewer sets per block so tiles fit in memory."""
    return f"ceil({n_sets_expr} / least({block_sets}, greatest({_BLOCK_SHINGLES} >> level, 2)))"


def _tile_within_blocks(members: DataFrame) -> DataFrame:
    """Create one tile per block.

    To connect components across blocks, a large cell is hash-partitioned with two different salts
    and its smallest set is replicated to every block of the first partitioning.
    """
    first_block, second_block = (
        f"pmod(xxhash64({salt}, leader, key), n_blocks)" for salt in (0, 1)
    )
    blocks_expr = f"if(is_hub OR n_blocks = 1, sequence(0, n_blocks - 1), array({first_block}, -1 - {second_block}))"
    return members.selectExpr("*", f"explode({blocks_expr}) AS block").selectExpr(
        "*", "block AS indexed", "block AS probing", "key.id AS label"
    )


def _tile_across_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Pair each block of non-`settled` members with every block in the same cell.

    `members` must have `settled`, which flags members already known to be in one component, and
    `n_settled`, their count per cell.
    """
    hash_expr = "xxhash64(leader, key)"
    return (
        members.selectExpr(
            "*",
            f"{_n_blocks('(n_sets - n_settled)', block_sets)} AS n_open",
            f"{_n_blocks('n_settled', block_sets)} AS n_closed",
        )
        .filter("n_open > 0")
        .selectExpr(
            "*",
            f"if(settled, n_open + pmod({hash_expr}, n_closed), pmod({hash_expr}, n_open)) AS block",
            "explode(sequence(0, if(settled, n_open, n_open + n_closed) - 1)) AS other",
        )
        .selectExpr(
            "*", "least(block, other) AS indexed", "greatest(block, other) AS probing"
        )
    )


def _survivors(tiles: DataFrame, vectors: DataFrame, min_percent: int) -> DataFrame:
    """Return the members of candidate pairs that pass the overlap bound.

    `seat` is a member's index within its tile, and `partners` lists the indices it is paired with.
    Pairs are skipped if they have the same `label` (already connected) or share a `home` in another
    cell.
    """

    def search_tile(members: list) -> Iterator[tuple]:
        tile = members[0]
        build_indices = np.flatnonzero(
            [member.block == tile.indexed for member in members]
        )
        probe_indices = np.flatnonzero(
            [member.block == tile.probing for member in members]
        )
        if not len(build_indices) or not len(probe_indices):
            return
        points = np.stack(
            [
                unpack_count_vector(tile.level, member.size, member.counts)
                for member in members
            ]
        )
        points = points.astype(np.min_scalar_type(points.max()))
        query_indices, match_indices = CountTree(points[build_indices]).search(
            points[probe_indices], min_percent
        )
        query_indices = probe_indices[query_indices]
        match_indices = build_indices[match_indices]
        labels = np.array([member.label for member in members])
        is_new_pair = (labels[query_indices] != labels[match_indices]) & (
            (query_indices > match_indices) | (tile.indexed < tile.probing)
        )
        homes = np.array([member.home for member in members])
        is_new_pair &= (homes[query_indices] != homes[match_indices]) | (
            homes[match_indices] == tile.leader
        )
        query_indices = query_indices[is_new_pair]
        match_indices = match_indices[is_new_pair]
        for member_idx in {*query_indices.tolist(), *match_indices.tolist()}:
            member = members[member_idx]
            yield member.tile, member.key, member.label, member_idx, match_indices[
                query_indices == member_idx
            ].tolist()

    tile_id = concat_ws(" ", *_TILE_KEYS).alias("tile")
    rows = tiles.select(
        tile_id, *_TILE_KEYS, "block", "key", "label", "size", "home"
    ).join(vectors, "key")
    output_schema = (
        f"tile string, {KEY_FIELD}, label long, seat int, partners array<int>"
    )
    return map_groups(rows, _TILE_KEYS, search_tile, output_schema)


def _verified(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity, spanning_only: bool
) -> DataFrame:
    """Verify candidate pairs by exact set intersection and return `high` to `low` label edges.

    With `spanning_only`, skip pairs already connected within the tile and emit one edge from each
    label directly to the minimum label of its component.
    """

    def verify_tile(members: list) -> Iterator[tuple]:
        member_indices = [member.seat for member in members]
        shingle_sets = dict(
            zip(member_indices, similarity.sets([member.text for member in members]))
        )
        labels = {member.seat: member.label for member in members}
        components = {label: {label} for label in labels.values()}
        for member in members:
            member_shingles = shingle_sets[member.seat]
            for partner_idx in member.partners.tolist():
                component = components[member.label]
                partner_component = components[labels[partner_idx]]
                if component is partner_component:
                    continue
                overlap = np.count_nonzero(
                    find_sorted(member_shingles, shingle_sets[partner_idx]) >= 0
                )
                if not is_similar(
                    overlap,
                    len(member_shingles),
                    len(shingle_sets[partner_idx]),
                    similarity.min_percent,
                ):
                    continue
                if spanning_only:
                    smaller, larger = sorted((component, partner_component), key=len)
                    larger |= smaller
                    components.update(dict.fromkeys(smaller, larger))
                else:
                    low, high = sorted((member.label, labels[partner_idx]))
                    yield high, low, overlap / (
                        len(member_shingles) + len(shingle_sets[partner_idx]) - overlap
                    )
        for label, component in components.items():
            if label > min(component):
                yield label, min(component), None

    rows = candidates.join(texts.dropDuplicates(["key"]), "key").drop("key")
    return map_groups(
        rows, ["tile"], verify_tile, "high long, low long, jaccard double"
    )


class _SimilaritySearch:
    """Intermediate tables shared by the similar-pair search and near-duplicate clustering."""

    def __init__(
        self, docs: DataFrame, similarity: Similarity, block_sets: int, scratch: Scratch
    ):
        self._docs = docs
        self._similarity = similarity
        self._scratch = scratch
        self._signed = scratch.table(compute_signatures(docs, similarity))
        self._representatives = scratch.table(_representatives(self._signed))
        self._candidates = scratch.table(
            _candidates(self._signed, self._representatives)
        )
        members = _assign_cells(self._candidates, similarity.min_percent, scratch)
        cells = _find_candidate_cells(members)
        cells = scratch.table(
            cells.withColumn("n_blocks", expr(_n_blocks("n_sets", block_sets)))
        )
        self.members = members.join(cells, _CELL_KEYS)
        self.has_large_cells = not cells.filter("n_blocks > 1").isEmpty()

    def survivors_of(self, tiles: DataFrame) -> DataFrame:
        """Search each tile's R-tree and materialize the members of the candidate pairs."""
        vectors = self._candidates.select("key", "counts")
        return self._scratch.table(
            _survivors(tiles, vectors, self._similarity.min_percent)
        )

    def texts_of(self, rows: DataFrame) -> DataFrame:
        """Return `key` and `text` of the input rows whose key is in `rows`."""
        texts = self._docs.select(
            document_key().alias("key"), expr("binary(text) AS text")
        )
        lookup_keys = broadcast_if_small(
            self._scratch.table(rows.select("key").distinct())
        )
        return texts.join(lookup_keys, "key")

    def links_of_reused_ids(self) -> DataFrame:
        """Return edges from each id with multiple distinct texts to the class of each text."""
        has_multiple_versions = F.min("key.version") != F.max("key.version")
        reused_ids = self._signed.groupBy(col("key.id").alias("doc_id")).agg(
            has_multiple_versions.alias("differ")
        )
        reused_ids = self._scratch.table(reused_ids.filter("differ"))
        edges = self.membership().join(reused_ids, "doc_id").filter("doc_id > class_id")
        edges = edges.selectExpr("doc_id AS high", "class_id AS low")
        return edges.limit(0) if reused_ids.isEmpty() else edges

    def membership(self) -> DataFrame:
        """Return every row's `doc_id`, `n_shingles` and the `class_id` of its shingle set."""
        classes = self._representatives.selectExpr("digest", "key.id AS first_id")
        return self._signed.join(classes, "digest", "left").selectExpr(
            "key.id AS doc_id",
            "size AS n_shingles",
            "coalesce(first_id, key.id) AS class_id",
        )


def _with_component_label(
    rows: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add `label`, the minimum id known to be connected to `node_col`."""
    joined = rows.join(components, col(node_col) == col("high"), "left")
    return joined.withColumn("label", coalesce("low", node_col)).drop("high", "low")


def _with_largest_group_settled(members: DataFrame, scratch: Scratch) -> DataFrame:
    largest_components = (
        members.groupBy(*_CELL_KEYS, "label")
        .agg(count("*").alias("n_settled"))
        .groupBy(*_CELL_KEYS)
        .agg(F.max(struct("n_settled", col("label").alias("largest"))).alias("group"))
        .select(*_CELL_KEYS, "group.*")
    )
    return members.join(scratch.table(largest_components), _CELL_KEYS).selectExpr(
        "*", "label = largest AS settled"
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `class_id`.

    `component_id` is the minimum id in the row's connected component, and `class_id` is the minimum
    id with an identical shingle set. `block_sets` bounds the work per task and does not affect the
    result.

    A text that is null or has no words has no shingles and forms its own component. Duplicate rows
    get the same result, and different texts with the same id form one node with all their edges. A
    row with a null id takes the class of an identical set if one exists and otherwise gets nulls.
    Other columns are ignored. Empty input produces an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        search = _SimilaritySearch(docs, similarity, block_sets, scratch)
        large_cell_members = search.members.filter("n_blocks > 1")
        within_block_candidates = search.survivors_of(
            _tile_within_blocks(search.members)
        )
        texts = scratch.table(
            search.texts_of(
                within_block_candidates.select("key").union(
                    large_cell_members.select("key")
                )
            )
        )
        edges = _verified(within_block_candidates, texts, similarity, True).select(
            "high", "low"
        )
        components = connected_components(
            edges.union(search.links_of_reused_ids()), scratch
        )

        if search.has_large_cells:
            large_cell_members = scratch.table(
                _with_component_label(large_cell_members, "key.id", components)
            )
            tiles = _tile_across_blocks(
                _with_largest_group_settled(large_cell_members, scratch), block_sets
            )
            cross_block_candidates = search.survivors_of(tiles)
            if not cross_block_candidates.isEmpty():
                texts = texts.join(
                    broadcast_if_small(cross_block_candidates.select("key")),
                    "key",
                    "semi",
                )
                edges = _verified(
                    cross_block_candidates, texts, similarity, True
                ).select("high", "low")
                components = connected_components(components.union(edges), scratch)

        groups = _with_component_label(search.membership(), "class_id", components)
        groups = groups.selectExpr(
            "doc_id", "n_shingles", "label AS component_id", "class_id"
        )
        return stored(groups)


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each row's class membership.

    Pairs have the class ids `low` and `high` and their `jaccard` similarity. Memberships have
    `doc_id`, `n_shingles` and `class_id`. Edge cases are handled as in `find_near_duplicate_groups`,
    which is preferable when a large group would have too many pairs to enumerate.
    """
    with Scratch(docs.sparkSession) as scratch:
        search = _SimilaritySearch(docs, similarity, block_sets, scratch)
        members = search.members.selectExpr(
            "*", "key.id AS label", "false AS settled", "0 AS n_settled"
        )
        candidates = search.survivors_of(_tile_across_blocks(members, block_sets))
        edges = _verified(candidates, search.texts_of(candidates), similarity, False)
        return stored(edges.distinct()), stored(search.membership())


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep rows whose id is null or the minimum of their group, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity)
        .filter("doc_id > component_id")
        .select("doc_id")
    )
    rows = nest_columns(docs, doc_id=col("doc_id"))
    return unnest_columns(
        rows.join(broadcast_if_small(stored(duplicate_ids)), "doc_id", "anti")
    )
