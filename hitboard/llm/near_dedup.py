"""Near-duplicate detection using b-bit MinHash.

Identical texts are collapsed into one node. Nodes that share an LSH band are candidates, and bands
with the same minimum node form one bucket, so a cluster of near duplicates is compared roughly once
instead of once per band. Buckets are split into tiles of bounded size. Within a tile, popcounts on
packed signatures filter out most pairs; only the remaining texts are fetched and verified against
their full shingle sets. Each tile emits only a spanning forest of the matches it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from hitboard import tuning
from hitboard.llm.arrays import bounded_batches, pack_rows, concat_ranges, unpack_rows
from hitboard.llm.documents import select_keyed_texts, deduplicate_by_key
from hitboard.llm.groups import (
    merge_components,
    doc_id_sort_key,
    find_unresolved_members,
    with_representative,
)
from hitboard.llm.minhash import SIGNATURE_LONGS, MinHash, estimate_similarity
from hitboard.operators.graphs import connected_components
from hitboard.operators.joins import broadcast_if_small, lookup_join
from hitboard.workspace import materialize, scratch_block, get_table_size

_BATCH_BYTES = 2**21
# When sizing tiles, this many shingles count as one additional document.
_SHINGLES_PER_WEIGHT_UNIT = 2000
_SKETCH_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: bigint>, digest binary, "
    "n_shingles bigint, bands array<bigint>, signature binary"
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = 128,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two documents match if their word shingle sets, as defined by ``MinHash``, have a Jaccard
    similarity of at least ``threshold``. There are no false positives, and the false negative rate at
    the threshold is about 1 in 300,000. ``component_id`` is the smallest id in the connected component,
    and that document is kept; null ids sort last. Documents without words never match and are kept.
    Duplicate rows get identical results. ``tile_documents`` only limits per-task memory.
    """
    groups = _compute_duplicate_groups(
        docs, MinHash(shingle_words, threshold), tile_documents
    )
    return groups.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = 128,
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` unchanged, with duplicate rows removed."""
    groups = _compute_duplicate_groups(
        docs, MinHash(shingle_words, threshold), tile_documents
    )
    return deduplicate_by_key(docs, groups.filter("kept").select("key").distinct())


def _compute_duplicate_groups(
    docs: DataFrame, minhash: MinHash, tile_documents: int
) -> DataFrame:
    texts = select_keyed_texts(docs)
    with scratch_block(docs.sparkSession) as keep:
        sketches = materialize(_compute_sketches(texts, minhash))
        sketch_aggs = [
            first(name).alias(name) for name in ("n_shingles", "bands", "signature")
        ]
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min(doc_id_sort_key()).alias("place"), *sketch_aggs)
            .withColumn("node", monotonically_increasing_id())
        )
        members = _bucket_members(nodes, tile_documents)
        components = connected_components(
            _find_verified_edges(_build_initial_tiles(members), texts, minhash)
        )
        large_bucket_members = members.filter("stripes > 1")
        if not large_bucket_members.isEmpty():
            unresolved = find_unresolved_members(large_bucket_members, components)
            if get_table_size(unresolved).rows:
                components = merge_components(
                    components,
                    _find_verified_edges(
                        _build_remaining_tiles(unresolved, tile_documents),
                        texts,
                        minhash,
                    ),
                )

        representatives = materialize(
            with_representative(nodes, components).select(
                "digest", col("leader.key").alias("leader")
            )
        )
        return keep(
            lookup_join(
                sketches.select("key", "digest", "n_shingles"),
                representatives,
                ["digest"],
                "left",
            )
            .withColumn("leader", coalesce("leader", "key"))
            .selectExpr(
                "key",
                "n_shingles",
                "leader.doc_id AS component_id",
                "key = leader AS kept",
            )
        )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            shingle_counts, bands, signatures = minhash.sketch(batch["text"])
            row_bounds = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": batch["digest"],
                    "n_shingles": shingle_counts,
                    "bands": pa.ListArray.from_arrays(
                        row_bounds * bands.shape[1], bands.ravel()
                    ),
                    "signature": pack_rows(
                        signatures.ravel(), row_bounds * SIGNATURE_LONGS
                    ),
                }
            )

    return texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        sketch_batches, _SKETCH_SCHEMA
    )


def _bucket_members(nodes: DataFrame, tile_documents: int) -> DataFrame:
    """Return one row per ``bucket`` and node, with the number of ``stripes`` the bucket needs."""
    node_bands = nodes.select("node", explode("bands").alias("band"))
    shared_bands = materialize(
        node_bands.groupBy("band")
        .agg(F.min("node").alias("bucket"), count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    members = materialize(
        lookup_join(node_bands, shared_bands, ["band"])
        .select("bucket", "node")
        .distinct()
        .join(nodes.select("node", "place.key", "n_shingles", "signature"), "node")
    )
    stripe_counts = materialize(
        members.groupBy("bucket").agg(_stripes_needed(tile_documents).alias("stripes"))
    )
    return materialize(lookup_join(members, stripe_counts, ["bucket"]))


def _stripes_needed(tile_documents: int) -> Column:
    return ceil(
        F.sum(1 + col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT) / tile_documents
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small bucket, and hash-partition large buckets twice to connect dense clusters."""
    return members.selectExpr(
        "*", "explode(if(stripes > 1, array(0L, 1L), array(0L))) AS way"
    ).selectExpr(
        "struct(bucket, way, pmod(xxhash64(bucket, way, node), stripes) AS stripe) AS tile",
        "key",
        "signature",
        "node AS component",
        "true AS outsider",
        "true AS asks",
        "true AS answers",
    )


def _build_remaining_tiles(unresolved: DataFrame, tile_documents: int) -> DataFrame:
    """Build tiles that pair each row flagged ``outsider`` with every member of its bucket."""
    grid_heights = (
        unresolved.filter("outsider")
        .groupBy("bucket")
        .agg(_stripes_needed(tile_documents).alias("height"))
    )
    members = lookup_join(unresolved, materialize(grid_heights), ["bucket"])
    queries = members.filter("outsider").selectExpr(
        "*",
        "pmod(xxhash64(node), height) AS row",
        "explode(sequence(0, stripes - 1)) AS stripe",
        "true AS asks",
    )
    targets = members.selectExpr(
        "*",
        "explode(sequence(0, height - 1)) AS row",
        "pmod(xxhash64(node), stripes) AS stripe",
        "false AS asks",
    )
    return queries.unionByName(targets).selectExpr(
        "struct(bucket, row, stripe) AS tile",
        "key",
        "signature",
        "component",
        "outsider",
        "asks",
        "NOT asks answers",
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges (``src``, ``dst``) between components that share a tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        candidate_mask = _find_candidate_pairs(tile, minhash)
        return tile.filter(candidate_mask.any(axis=0) | candidate_mask.any(axis=1))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_spanning_edges(tile, minhash)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})

    # An explicit partition count stops AQE from coalescing tiles, which are small but expensive to process.
    num_partitions = tuning.shuffle_partitions(texts.sparkSession)
    candidates = materialize(
        tiles.repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(filter_candidates, tiles.schema)
    )
    candidate_keys = materialize(candidates.select("key").distinct())
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys), "key", "left_semi"
    ).dropDuplicates(["key"])
    tiles_with_text = candidates.join(candidate_texts, "key").repartition(
        num_partitions, "tile"
    )
    return tiles_with_text.groupBy("tile").applyInArrow(
        verify_candidates, "src bigint, dst bigint"
    )


def _find_candidate_pairs(tile: pa.Table, minhash: MinHash) -> np.ndarray:
    """Return a mask of cross-component row pairs that pass the estimated similarity cutoff, marking each once."""
    signatures = unpack_rows(tile["signature"], np.uint64)[0].reshape(
        -1, SIGNATURE_LONGS
    )
    component, is_outsider, is_query, is_target = (
        tile[x].to_numpy() for x in ("component", "outsider", "asks", "answers")
    )
    candidate_mask = np.zeros((len(tile), len(tile)), bool)
    estimates = estimate_similarity(signatures[is_query], signatures[is_target])
    candidate_mask[np.ix_(is_query, is_target)] = estimates >= minhash.least_estimate
    return candidate_mask & ((component[:, None] < component) | ~is_outsider)


def _find_spanning_edges(tile: pa.Table, minhash: MinHash) -> Iterator[tuple[int, int]]:
    candidate_mask = _find_candidate_pairs(tile, minhash)
    shingles, offsets = minhash.full_sets(tile["text"])
    sizes = np.diff(offsets)
    component = tile["component"].to_numpy().copy()
    last_seen_row = np.full(shingles.max() + 1, -1, np.int32)
    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = np.flatnonzero(candidate_mask[row] & (component != component[row]))
        if not len(candidates):
            continue
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matched = np.unique(
            component[
                candidates[
                    minhash.reaches_threshold(
                        overlap, sizes[row] + sizes[candidates] - overlap
                    )
                ]
            ]
        )
        yield from ((component[row], dst) for dst in matched)
        component[np.isin(component, matched)] = component[row]
