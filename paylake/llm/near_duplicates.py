"""Near-duplicate document clustering with MinHash locality-sensitive hashing (LSH).

Equivalent to comparing every pair of shingle sets that share a band, without materializing all pairs:

1. Documents with identical shingle sets are deduplicated into one node.
2. In each bucket (the nodes that share a band), every node is compared with one central pivot.
   This connects a near-duplicate cluster of any size in a linear number of comparisons.
3. A bucket is resolved if its non-pivot nodes are now in one connected component. The rest are
   split into tiles of bounded size, in which tasks compare signatures across components.

Every edge must pass a signature check and is then verified against the full shingle sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from paylake.llm import documents
from paylake.llm.batches import Batches, limit_batch_size, map_batches
from paylake.llm.components import find_connected_components
from paylake.llm.minhash import MinHash
from paylake.operators.joins import lookup_join, semi_join, anti_join
from paylake.operators.versions import first_per_key
from paylake.sources import scratch

_SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_digest binary, signature array<long>"
_CANDIDATE_SCHEMA = "node long, block long"
# For verification, each component's texts are grouped into blocks of about this many shingles.
_SHINGLES_PER_BLOCK = 20_000


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_size: int = 2048
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    ``tile_size`` bounds the signatures a task holds in memory; it does not affect the result.

    Null, empty or blank texts have no shingles, match nothing and are kept. Null ids sort last.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    docs = documents.select_with_key(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    with scratch.workspace(docs.sparkSession) as spill:
        sketches = spill(
            map_batches(
                docs, partial(_compute_sketches, minhash=minhash), _SKETCH_SCHEMA
            )
        )
        nodes = first_per_key(
            sketches.where("n_shingles > 0"), ["set_digest"], [_document_key()]
        )
        nodes = spill(nodes.withColumn("node", F.monotonically_increasing_id()))
        members = _assign_lsh_buckets(nodes, spill)
        candidate_nodes = semi_join(
            nodes.select("node", *documents.KEY_COLUMNS), members, "node"
        )
        texts = lookup_join(
            docs, candidate_nodes, documents.KEY_COLUMNS, "inner"
        ).select("node", "text")
        texts = spill(texts.dropDuplicates(["node"]))

        edges = spill(_find_pivot_edges(members, nodes, texts, minhash))
        components = find_connected_components(edges, spill)
        non_pivots = _with_component(
            members.where("node <> pivot").drop("pivot"), components
        )
        unresolved = spill(_filter_multi_component_buckets(non_pivots))
        if max_outside_largest := unresolved.agg(F.max("outsiders")).first()[0]:
            if max_outside_largest > tile_size:
                unresolved = spill(
                    _prune_large_buckets(unresolved, texts, minhash, tile_size, spill)
                )
            edges = spill(
                _find_cross_component_edges(
                    unresolved, nodes, texts, minhash, tile_size, spill
                )
            )
            if edges.count():
                components = find_connected_components(components.union(edges), spill)
        return scratch.spill(_label_duplicates(sketches, nodes, components))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per cluster found by :func:`near_duplicates`, preserving all columns."""
    kept_keys = (
        near_duplicates(docs, minhash)
        .where("kept")
        .select(*documents.KEY_COLUMNS)
        .distinct()
    )
    return documents.fetch_by_key(docs, kept_keys)


def _document_key() -> Column:
    return F.struct(*documents.key_sort_fields())


def _compute_sketches(batches: Batches, minhash: MinHash) -> Batches:
    for batch in limit_batch_size(batches):
        shingle_sets = [
            minhash.shingle_hashes(text) for text in batch["text"].to_pylist()
        ]
        signatures = [
            minhash.signature(hashes) if len(hashes) else None
            for hashes in shingle_sets
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in documents.KEY_COLUMNS},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "signature": pa.array(signatures, pa.list_(pa.int64())),
            }
        )


def _assign_lsh_buckets(nodes: DataFrame, spill: scratch.Spill) -> DataFrame:
    """Return ``(bucket, node, pivot)`` rows for every bucket with more than one node.

    The pivot is the node with the largest total bucket size, as it best represents the shared content.
    """
    bands = nodes.select("node", F.explode("signature").alias("bucket"))
    shared_buckets = bands.groupBy("bucket").count().where("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = spill(
        lookup_join(bands, shared_buckets, "bucket", "inner").withColumn(
            "company", total_bucket_size
        )
    )
    pivot = F.max(F.struct("company", "node"))["node"]
    pivots = members.groupBy("bucket").agg(pivot.alias("pivot"))
    return spill(
        lookup_join(members.select("bucket", "node"), pivots, "bucket", "inner")
    )


def _find_pivot_edges(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = (
        members.where("node <> pivot")
        .select("node", F.col("pivot").alias("block"))
        .distinct()
    )
    signatures = nodes.select("node", "signature")
    for endpoint in ("node", "block"):
        pairs = lookup_join(
            pairs, signatures.toDF(endpoint, f"of_{endpoint}"), endpoint, "inner"
        )
    candidates = pairs.where(
        minhash.signatures_agree(F.col("of_node"), F.col("of_block"))
    )
    blocks = texts.select(
        F.col("node").alias("block"), F.array("text").alias("block_texts")
    )
    return _verify_candidates(
        candidates.select("node", "block"), texts, blocks, minhash
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row includes its bucket's ``largest`` component and the node counts inside (``insiders``)
    and outside (``outsiders``) that component.
    """
    largest = F.max(F.struct("count", "component"))
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            largest["component"].alias("largest"),
            largest["count"].alias("insiders"),
            (F.sum("count") - largest["count"]).alias("outsiders"),
        )
    )
    members = members.select("bucket", "node", "component")
    return lookup_join(members, buckets.where("outsiders > 0"), "bucket", "inner")


def _prune_large_buckets(
    unresolved: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    tile_size: int,
    spill: scratch.Spill,
) -> DataFrame:
    """Remove nodes from oversized buckets where they provably cannot match another component.

    Boilerplate puts many unrelated texts in one bucket. A match requires at least the threshold
    fraction of a node's shingles to occur in other components, which can be checked in linear time.
    """
    is_oversized = F.col("outsiders") > tile_size
    nodes_to_check = (
        unresolved.where(is_oversized).select("node", "component").distinct()
    )
    hashed = map_batches(
        lookup_join(nodes_to_check, texts, "node", "inner"),
        partial(_hash_shingles, minhash=minhash),
        "node long, component long, shingles array<long>",
    )
    shingles = spill(hashed).select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("common")
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()
    prunable_nodes = (
        lookup_join(
            shingles,
            shingles.groupBy("shingle").agg(is_shared).where("common"),
            "shingle",
        )
        .groupBy("node")
        .agg(
            (F.count("common") * denominator < F.count("*") * numerator).alias(
                "hopeless"
            )
        )
        .where("hopeless")
    )
    remaining = anti_join(unresolved.where(is_oversized), prunable_nodes, "node")
    return _filter_multi_component_buckets(spill(remaining)).unionByName(
        unresolved.where(~is_oversized)
    )


def _hash_shingles(batches: Batches, minhash: MinHash) -> Batches:
    for batch in limit_batch_size(batches):
        shingle_sets = [
            minhash.shingle_hashes(text).view(np.int64)
            for text in batch["text"].to_pylist()
        ]
        shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _find_cross_component_edges(
    unresolved: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    tile_size: int,
    spill: scratch.Spill,
) -> DataFrame:
    """Find edges between different components within the unresolved buckets."""
    node_blocks = spill(
        _assign_blocks(unresolved.select("node", "component").distinct(), nodes)
    )
    tiles = _build_comparison_tiles(
        lookup_join(unresolved, node_blocks.drop("component"), "node", "inner"),
        tile_size,
    )
    candidates = map_batches(
        tiles, partial(_compare_signatures, minhash=minhash), _CANDIDATE_SCHEMA
    )
    blocks = (
        lookup_join(texts, node_blocks.select("node", "block"), "node", "inner")
        .groupBy("block")
        .agg(F.collect_list("text").alias("block_texts"))
    )
    return _verify_candidates(candidates.distinct(), texts, blocks, minhash)


def _assign_blocks(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Hash-partition each component into bounded blocks, each keyed by its smallest node id."""
    members = lookup_join(
        members, nodes.select("node", "n_shingles", "signature"), "node", "inner"
    )
    weights = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    block_index = F.pmod(
        F.xxhash64("node"), F.ceil(F.col("weight") / _SHINGLES_PER_BLOCK)
    )
    block = F.min("node").over(Window.partitionBy("component", block_index))
    return lookup_join(members, weights, "component", "inner").withColumn(
        "block", block
    )


def _build_comparison_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each bucket into shards (the ``hand`` column) and pair the shards into tiles.

    Each shard outside the largest component is paired with itself and all later shards. Shards of
    the largest component come last and are never paired with each other.
    """
    n_other_shards, n_largest_shards = (
        F.ceil(F.col(name) / tile_size) for name in ("outsiders", "insiders")
    )
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    shard = F.when(
        in_largest, n_other_shards + F.pmod(node_hash, n_largest_shards)
    ).otherwise(F.pmod(node_hash, n_other_shards))
    n_paired_shards = F.when(in_largest, n_other_shards).otherwise(
        n_other_shards + n_largest_shards
    )
    member = F.struct("hand", "node", "component", "weight", "block", "signature")
    return (
        members.withColumn("hand", shard)
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), n_paired_shards - 1))
        )
        .groupBy(
            "bucket",
            F.least("hand", "partner").alias("first"),
            F.greatest("hand", "partner").alias("second"),
        )
        .agg(F.collect_list(member).alias("members"))
    )


def _compare_signatures(batches: Batches, minhash: MinHash) -> Batches:
    """Yield ``(node, block)`` candidates for nodes with a signature match in a larger component."""
    for batch in limit_batch_size(batches):
        candidates = set()
        tiles = zip(
            *[batch[name].to_pylist() for name in ("bucket", "first", "second")]
        )
        for (bucket, first, second), members in zip(tiles, batch["members"]):
            *fields, signatures = members.values.flatten()
            shards, nodes, components, weights, blocks = (
                field.to_numpy() for field in fields
            )
            signatures = signatures.flatten().to_numpy().reshape(len(nodes), -1)
            for probe_shard, target_shard in {(first, second), (second, first)}:
                targets = np.flatnonzero(shards == target_shard)
                for probe in np.flatnonzero(shards == probe_shard):
                    is_larger = weights[targets] > weights[probe]
                    is_tied = weights[targets] == weights[probe]
                    eligible = targets[
                        is_larger | is_tied & (components[targets] > components[probe])
                    ]
                    matches = minhash.agreeing_rows(
                        signatures[probe], signatures[eligible], bucket
                    )
                    candidates.update(
                        (nodes[probe], block)
                        for block in set(blocks[eligible[matches]])
                    )
        columns = np.array(list(candidates), np.int64).reshape(-1, 2).T
        yield pa.record_batch(list(columns), names=["node", "block"])


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, blocks: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the ``(node, block)`` candidates whose node is similar to any text in the block."""
    candidate_texts = lookup_join(
        lookup_join(candidates, texts, "node", "inner"), blocks, "block", "inner"
    )
    return map_batches(
        candidate_texts,
        partial(_compare_shingle_sets, minhash=minhash),
        _CANDIDATE_SCHEMA,
    )


def _compare_shingle_sets(batches: Batches, minhash: MinHash) -> Batches:
    cached_block, block_shingles = None, []
    for batch in limit_batch_size(batches):
        match_mask = []
        for text, block, block_texts in zip(
            batch["text"], batch["block"], batch["block_texts"]
        ):
            if block.as_py() != cached_block:
                cached_block = block.as_py()
                block_shingles = [
                    minhash.shingles(other) for other in block_texts.as_py()
                ]
            node_shingles = minhash.shingles(text.as_py())
            match_mask.append(
                any(
                    minhash.are_similar(node_shingles, other)
                    for other in block_shingles
                )
            )
        yield batch.select(["node", "block"]).filter(match_mask)


def _label_duplicates(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    nodes = _with_component(
        nodes.select("node", "set_digest", *documents.KEY_COLUMNS), components
    )
    canonical_keys = nodes.groupBy("component").agg(
        F.min(_document_key()).alias("leader")
    )
    canonical_by_digest = lookup_join(
        nodes, canonical_keys, "component", "inner"
    ).select("set_digest", "leader")
    canonical_key = F.coalesce("leader", _document_key())
    return lookup_join(
        sketches.drop("signature"), canonical_by_digest, "set_digest"
    ).select(
        *documents.KEY_COLUMNS,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == _document_key()).alias("kept"),
    )
