"""Near-duplicate text detection using SimHash and pigeonhole blocking.

If fingerprints are split into b blocks, two that differ in at most d bits agree on at least b - d
whole blocks (Manku, Jain and Das Sarma, 2007). Every choice of b - d blocks is thus a join key, and
only fingerprints that share a key are compared. Texts are read once, and fingerprints are
deduplicated before the search.

Near duplicates of one text differ in the same few bits, which creates skewed keys. The same rule
splits a skewed key: the bits that vary among its fingerprints are divided into d + 1 blocks, and
any two fingerprints within distance d agree on at least one block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from meterlake.llm.batches import (
    limit_batch_bytes,
    find_group_starts,
    iter_utf8_bytes,
    rebatch_by_group,
)
from meterlake.llm.columns import document_key, deduplicate_by_key
from meterlake.llm.components import LINK_SCHEMA, UnionFind, with_component_min
from meterlake.sources.workspace import Stage, scratch, stage

HASH_SEED = 42
CANDIDATES_IN_MEMORY = 100_000
MAX_KEY_BLOCKS = 5
# Splitting a key is worth the extra shuffle if at most this fraction of its comparisons remains.
MAX_REMAINING_FRACTION = 0.5

# Chunks end on word boundaries and are small enough that a 16-bit word counter cannot overflow.
_TEXT_CHUNK = re.compile(rb".{1,65536}\S*", re.DOTALL)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. The search is exact; ``tile_rows`` only bounds how many
    rows a task holds at a time.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Texts are never
    truncated. Rows with a duplicate id each get the result for their own text. Rows with a null id
    are linked too, and a group of only such rows has a null ``component_id``. Other columns are
    ignored, and empty input returns an empty result.
    """
    fingerprints = _stage_fingerprints(documents, shingle_words)
    return fingerprints.join(
        _cluster_fingerprints(fingerprints, max_distance, tile_rows), "node"
    ).selectExpr(
        "key.doc_id", "node AS fingerprint", "smallest.key.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, with all columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row values.
    """
    groups = _cluster_fingerprints(
        _stage_fingerprints(documents, shingle_words), max_distance, tile_rows
    )
    canonical_keys = groups.where("first = smallest").select("first.key")
    return (
        deduplicate_by_key(document_key(), documents)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text, shingle_words) for text in iter_utf8_bytes(texts)),
            pa.int64(),
        )

    return simhash(text)


def build_key_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Build signed bit masks such that any pair within ``max_distance`` matches under at least one.

    More fingerprints get more blocks and thus longer keys, which keeps chance collisions rare.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16.")
    for blocks_per_key in range(1, MAX_KEY_BLOCKS + 1):
        n_blocks = blocks_per_key + max_distance
        if 2 ** (64 * blocks_per_key // n_blocks) >= 16 * n_fingerprints:
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [
        sum(combination) for combination in combinations(block_masks, blocks_per_key)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text, one bounded chunk at a time."""
    words, n_emitted = [], 0
    for chunk in _TEXT_CHUNK.finditer(text):
        words += chunk[0].lower().split()
        if (n_complete := len(words) - shingle_words + 1) > 0:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, n_emitted = words[n_complete:], n_emitted + n_complete
    if words and not n_emitted:
        yield [b" ".join(words)]


def _stage_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    limit_batch_bytes(documents.sparkSession)
    node = fingerprint("text", shingle_words)
    return stage(documents.select(document_key().alias("key"), node.alias("node")))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each distinct fingerprint, its ``first`` document and its component's ``smallest``."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    with scratch(fingerprints.sparkSession) as stage_temp:
        nodes = stage_temp(
            fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
        )
        masks = build_key_masks(max_distance, nodes.count())
        candidates = _generate_candidates(
            nodes, masks, max_distance, tile_rows, stage_temp
        )
        links = _verify_candidates(candidates, max_distance)
        return stage(with_component_min(nodes, links, "first", stage_temp))


def _generate_candidates(
    nodes: DataFrame,
    masks: list[int],
    max_distance: int,
    tile_rows: int,
    stage_temp: Stage,
) -> DataFrame:
    """Assign fingerprints that share a blocking key to bounded comparison groups (``cell``).

    Keys with a single fingerprint are dropped. A key is skewed if tiling would replicate its rows
    more often than finer blocks would. Skewed keys are split repeatedly while that saves work.
    """
    is_skewed = col("count") > (max_distance + 1) * tile_rows
    initial_cols = {"blocks": lit(0), "masks": lit(masks).cast("array<long>")}
    keyed = _with_blocking_keys(nodes.withColumns(initial_cols))
    finalized = []
    while True:
        shared_keys = stage_temp(keyed.groupBy("blocks").count().where("count > 1"))
        if shared_keys.where(is_skewed).isEmpty():
            candidates = reduce(
                DataFrame.union, finalized, keyed.join(shared_keys, "blocks")
            )
            return _assign_cells(candidates, tile_rows)
        refined_masks = stage_temp(
            _refine_masks(
                keyed.join(shared_keys.where(is_skewed), "blocks"), max_distance
            )
        )
        finalized.append(
            keyed.join(
                stage_temp(shared_keys.join(refined_masks, "blocks", "left_anti")),
                "blocks",
            )
        )
        keyed = stage_temp(_with_blocking_keys(keyed.join(refined_masks, "blocks")))


def _with_blocking_keys(nodes: DataFrame) -> DataFrame:
    """Explode ``masks`` and hash the masked bits of ``node`` into its blocking key, ``blocks``."""
    exploded = nodes.withColumn("mask", explode("masks"))
    return exploded.selectExpr("node", "xxhash64(blocks, mask, node & mask) AS blocks")


def _refine_masks(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return ``masks`` for ``max_distance`` + 1 disjoint blocks, for each key worth splitting.

    Bits are sorted by the probability that two of the key's fingerprints agree on them and assigned
    round-robin, which spreads the varying bits evenly across blocks. Every block of a selected key
    contains a varying bit, so it always produces smaller groups.
    """
    bit_means = ", ".join(f"avg(getbit(node, {bit}))" for bit in range(64))
    bit_stats = (
        "(p, i) -> (p * p + (1 - p) * (1 - p) AS agreement, shiftleft(1L, i) AS mask)"
    )
    block_bits = f"n -> filter(bits, (bit, rank) -> rank % {max_distance + 1} = n)"
    agreement = "aggregate(part.agreement, 1D, (a, b) -> a * b)"
    mask = "aggregate(part.mask, 0L, (a, b) -> a | b)"
    return (
        candidates.groupBy("blocks")
        .agg(expr(f"array({bit_means}) AS ones"))
        .selectExpr("blocks", f"sort_array(transform(ones, {bit_stats})) AS bits")
        .selectExpr(
            "blocks", f"transform(sequence(0, {max_distance}), {block_bits}) AS parts"
        )
        .where(
            f"aggregate(parts, 0D, (total, part) -> total + {agreement}) <= {MAX_REMAINING_FRACTION}"
        )
        .selectExpr("blocks", f"transform(parts, part -> {mask}) AS masks")
    )


def _assign_cells(candidates: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each key's ``count`` rows into tiles and assign a ``cell`` to every pair of tiles."""
    n_tiles = ceil(col("count") / tile_rows)
    tiled = candidates.select(
        "node",
        "blocks",
        pmod(xxhash64("node"), n_tiles).alias("tile"),
        explode(sequence(lit(0), n_tiles - 1)).alias("other"),
    )
    cell = xxhash64("blocks", least("tile", "other"), greatest("tile", "other"))
    return tiled.select(cell.alias("cell"), "node")


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning forests that link each cell's fingerprints within ``max_distance``."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["cell"], CANDIDATES_IN_MEMORY):
            fingerprints = batch["node"].to_numpy()
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            same_cell = np.append(~find_group_starts(batch["cell"]), False)
            union_find = UnionFind(len(nodes))
            rows = np.arange(len(fingerprints))
            for offset in count(1):
                rows = rows[same_cell[rows + offset]]
                if not len(rows):
                    break
                differing_bits = (
                    fingerprints[rows] ^ fingerprints[rows + offset]
                ).view(np.uint64)
                matches = rows[np.bitwise_count(differing_bits) <= max_distance]
                union_find.join(node_indices[matches], node_indices[matches + offset])
            yield union_find.links(nodes)

    return (
        candidates.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_links, LINK_SCHEMA)
    )
