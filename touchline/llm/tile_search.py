"""Per-tile similarity join: build a count tree over the indexed sets and query it with the probe sets."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import Batches, chunk_batches, map_batches
from touchline.llm.count_tree import CountTree
from touchline.llm.shingles import Similarity

_LINKS_PER_BATCH = 50_000
_LINK_TYPE = pa.struct(
    [("a", pa.int64()), ("b", pa.int64()), ("similarity", pa.float64())]
)

Link = tuple[int, int, float | None]


class TileMember(NamedTuple):
    """A set assigned to a tile on the build side (``indexed``), the probe side (``probes``), or both."""

    tile: dict
    node: int
    indexed: bool
    probes: bool
    text: bytes


def search_tiles(
    members_df: DataFrame, similarity: Similarity, every_pair: bool
) -> DataFrame:
    """Return links ``(a, b, similarity)`` from probe members to indexed members. Only a tile's index is held in memory.

    If ``every_pair`` is false, sets already known to be connected are not compared. Each node is instead linked,
    with a null similarity, to the smallest indexed node it is connected to within the tile.
    """

    def search_partition(batches: Batches) -> Batches:
        members = (
            TileMember(**row)
            for batch in chunk_batches(batches)
            for row in batch.to_pylist()
        )
        tile_links = (
            _find_tile_links(group, similarity, every_pair)
            for _, group in groupby(members, attrgetter("tile"))
        )
        links = chain.from_iterable(tile_links)
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(link_batch, _LINK_TYPE))

    partitioned_df = members_df.select(*TileMember._fields).repartition("tile")
    sorted_df = partitioned_df.sortWithinPartitions("tile", F.desc("indexed"), "node")
    return map_batches(sorted_df, search_partition, "a long, b long, similarity double")


def _find_tile_links(
    members: Iterator[TileMember], similarity: Similarity, every_pair: bool
) -> Iterator[Link]:
    groups = groupby(members, attrgetter("indexed"))
    has_index, first_group = next(groups)
    if not has_index:
        return
    indexed = list(first_group)
    nodes = [member.node for member in indexed]
    shingle_sets = [similarity.shingles(member.text) for member in indexed]
    tree = CountTree(shingle_sets, similarity.threshold)
    probes = chain(
        (
            (member.node, set_index, shingle_sets[set_index])
            for set_index, member in enumerate(indexed)
            if member.probes
        ),
        (
            (member.node, None, similarity.shingles(member.text))
            for _, probe_only in groups
            for member in probe_only
        ),
    )
    yield from (_all_links if every_pair else _spanning_links)(tree, nodes, probes)


def _all_links(
    tree: CountTree, nodes: list[int], probes: Iterable[tuple]
) -> Iterator[Link]:
    for node, set_index, shingles in probes:
        candidates = tree.survivors(shingles)
        matches, similarities = tree.verified(
            shingles, candidates[candidates != set_index]
        )
        yield from (
            (node, nodes[match], score)
            for match, score in zip(matches.tolist(), similarities.tolist())
        )


def _spanning_links(
    tree: CountTree, nodes: list[int], probes: Iterable[tuple]
) -> Iterator[Link]:
    roots = np.arange(len(nodes))
    for node, set_index, shingles in probes:
        is_connected = np.zeros(len(nodes), bool)
        if set_index is not None:
            is_connected[roots[set_index]] = True
        candidates = tree.survivors(shingles)
        # Verify each component's best candidate first. It usually matches, so the other members can be skipped.
        best_indices = np.unique(roots[candidates], return_index=True)[1]
        for candidate_batch in (
            candidates[best_indices],
            np.delete(candidates, best_indices),
        ):
            matches, _ = tree.verified(
                shingles, candidate_batch[~is_connected[roots[candidate_batch]]]
            )
            is_connected[roots[matches]] = True
        roots[is_connected[roots]] = is_connected.argmax()
        if set_index is None and is_connected.any():
            yield node, nodes[is_connected.argmax()], None
    yield from (
        (node, nodes[root], None)
        for node, root in zip(nodes, roots.tolist())
        if node != nodes[root]
    )
