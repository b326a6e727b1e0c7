"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wearline.llm.components import connected_components, find_roots, union_sets
from wearline.llm.groups import join_groups, filter_kept_documents
from wearline.llm.texts import make_text_udf
from wearline.llm.vantage_trees import HALF_MASKS, ShardTree, find_close_pairs
from wearline.sources.folders import materialize

_SHINGLE_BATCH_SIZE = 2**15
_SAMPLE_PER_SHARD = 64


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate detection settings. Fingerprints match if they differ in at most `max_distance` bits.

    A task searches about `shard_size` fingerprints at a time. Shard boundaries are chosen from a sample of at most
    `max_sample` fingerprints. Neither of these two settings affects the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_size: int = 2**15
    max_sample: int = 2**20


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the bitwise strict majority of the XXH64 hashes of a text's ASCII-lowercased word shingles.

    A text with fewer than `shingle_words` words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), dtype=">u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _fit_shard_trees(
    fingerprints: DataFrame, settings: SimHashSettings
) -> list[ShardTree]:
    count = fingerprints.count()
    sample_size = min(
        count * _SAMPLE_PER_SHARD // settings.shard_size, settings.max_sample
    )
    sampled = fingerprints.select("bits").filter(
        F.pmod(F.xxhash64("bits"), F.lit(max(count, 1))) < sample_size
    )
    sample_points = _to_uint64(sampled.limit(sample_size).toArrow()["bits"])
    leaf_size = min(_SAMPLE_PER_SHARD, settings.shard_size)
    return [
        ShardTree.fit(sample_points, mask, settings.max_distance, leaf_size)
        for mask in HALF_MASKS
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return (node, root) edges over the distinct fingerprints in `bits`, with the same connectivity as all close pairs.

    Each shard merges pairs with union-find as it finds them, so it emits at most one edge per fingerprint, however
    dense a cluster is.
    """
    trees = _fit_shard_trees(fingerprints, settings)
    radius = settings.max_distance

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, tree in enumerate(trees):
                paths, shards = zip(*tree.route(_to_uint64(batch["bits"])))
                members = pa.array(
                    [shard.view(np.int64) for shard in shards], pa.list_(pa.int64())
                )
                yield pa.record_batch(
                    {"half": [half] * len(paths), "path": paths, "members": members}
                )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["bits"].to_numpy())
        indices = np.arange(len(points))
        roots = indices.copy()
        for left, right in find_close_pairs(
            points.view(np.uint64), HALF_MASKS[shard["half"][0].as_py()], radius
        ):
            union_sets(roots, left, right)
        roots = find_roots(roots, indices)
        return pa.table(
            {"node": points[roots != indices], "root": points[roots[roots != indices]]}
        )

    assignments = fingerprints.select("bits").mapInArrow(
        assign_shards, "half long, path string, members array<long>"
    )
    shards = assignments.select(
        "half", "path", F.explode("members").alias("bits")
    ).groupBy("half", "path")
    return shards.applyInArrow(build_shard_edges, "node long, root long")


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Assign each (doc_id, text) row to a connected component of near-duplicates.

    Returns doc_id, fingerprint (hex), component_id, component_size, kept and text_sha256. A component's id is its
    smallest doc_id, or null if it has only null ids, and the row with that id is kept. Fingerprints are deduplicated
    before the search. Null texts and texts with no words have fingerprint zero and are matched like any other.
    Duplicate rows each produce an output row. Empty input gives empty output.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        values = [
            simhash(text, settings.shingle_words, settings.seed) for text in encoded
        ]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    hashed_docs = materialize(
        documents.select(
            "doc_id",
            make_text_udf(compute_fingerprints, "long")("text").alias("bits"),
            digest,
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("bits").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )

    components = connected_components(
        build_fingerprint_edges(fingerprints, settings)
    ).withColumnRenamed("node", "bits")
    with_roots = materialize(
        fingerprints.join(components, "bits", "left").withColumn(
            "root", F.coalesce("root", "bits")
        )
    )
    component_stats = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    members = join_groups(hashed_docs, with_roots.drop("first_id"), "bits", "copies")
    return join_groups(
        members, materialize(component_stats), "root", "component_size"
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "text_sha256",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per component: the document with the smallest id, with all its columns."""
    return filter_kept_documents(documents, near_duplicate_groups(documents, settings))
