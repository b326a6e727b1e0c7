"""Benchmark decontamination: detect benchmark items in documents so that evaluation data does not leak into training.

A window of about an item's length slides over each text, one word at a time. Windows whose SimHash is close to that of
an item window are candidates, and each is verified by the exact weighted Jaccard similarity of its shingles with the
item's.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.arrays import positions_in_segment
from wearline.llm.groups import unique_column_name
from wearline.llm.hamming_index import MAX_WINDOW, HammingIndex, WindowFingerprints
from wearline.llm.texts import TokenizedTexts, splitmix64, make_text_udf
from wearline.operators.skew import broadcast_if_small
from wearline.sources.folders import materialize

_MATCHES_SCHEMA = "array<struct<similarity: double, item_id: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"similarity": pa.float64(), "item_id": pa.int64()})
)
_WORD_BYTE_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_WINDOW_BATCH_SIZE = 2**13
_SHORT_WORD_BYTES = 4


@dataclass(frozen=True)
class DecontaminationSettings:
    """Matching thresholds and performance settings for decontamination.

    A window matches an item if the weighted Jaccard similarity of their word shingles is at least `min_similarity`.
    Every window within Hamming distance `radius` of an item window is verified. Item lengths are rounded down to a
    geometric series of window sizes with ratio `size_step`, which bounds the number of passes over a text; a ratio of 1
    gives every length its own size. The benchmark is sent to tasks in shards of about `part_bytes`, and each shard
    costs one scan of the corpus.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    size_step: float = 1.25
    part_bytes: int = 2**21

    def window_sizes(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each item's window size, allowing for the words a match may lack so truncated copies are found."""
        sizes = [min(max(self.shingle_words, 2), MAX_WINDOW)]
        while sizes[-1] < MAX_WINDOW:
            sizes.append(
                min(max(sizes[-1] + 1, int(sizes[-1] * self.size_step)), MAX_WINDOW)
            )
        slack = (
            (word_counts - self.shingle_words + 1)
            * (1 - self.min_similarity)
            / (1 + self.min_similarity)
        )
        return np.array(sizes)[
            np.searchsorted(sizes, word_counts - np.floor(slack + 1e-9), side="right")
            - 1
        ]


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, so that matching ignores case, punctuation and whitespace."""
    return TokenizedTexts(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " "
        ),
        _WORD_BYTE_MASK,
    )


def _feature_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return the SimHash feature hashes, one for each word except the last.

    Short words are so common that they would bias all long windows towards the same fingerprint, so each is hashed as a
    bigram with the next word. Other words are hashed as unigrams, which minimizes the features that an edit changes.
    """
    hashes = words.hashes()
    return np.where(
        words.lengths[:-1] <= _SHORT_WORD_BYTES,
        splitmix64(3 * hashes[:-1] + hashes[1:]),
        hashes[:-1],
    )


class BenchmarkShard:
    """A subset of the benchmark items. Indexes are not serialized; each task builds them from the texts lazily."""

    def __init__(
        self, items: pa.Table, item_count: int, settings: DecontaminationSettings
    ):
        self._item_ids = items["item_id"].to_pylist()
        self._texts = items["text"].combine_chunks()
        self._sharers = {
            shingle: count
            for shared in items["shared"].to_pylist()
            for shingle, count in shared or ()
        }
        self._item_count = item_count
        self._settings = settings

    @cached_property
    def _words(self) -> TokenizedTexts:
        return tokenize_normalized(self._texts)

    @cached_property
    def _indexes(self) -> list[tuple[int, np.ndarray, np.ndarray, HammingIndex]]:
        """One (size, items, offsets, fingerprint index) tuple per window size, covering all windows of its items."""
        words, indexes = self._words, []
        hashes = _feature_hashes(words)
        sizes = self._settings.window_sizes(words.counts)
        for size in np.unique(sizes[sizes <= words.counts]).tolist():
            items = np.flatnonzero((sizes == size) & (words.counts >= size))
            fingerprints = [
                WindowFingerprints(
                    hashes[words.bounds[i] : words.bounds[i + 1] - 1]
                ).of_size(size - 1)
                for i in items
            ]
            window_counts = words.counts[items] - size + 1
            index = HammingIndex(np.concatenate(fingerprints), self._settings.radius)
            indexes.append(
                (
                    size,
                    np.repeat(items, window_counts),
                    positions_in_segment(window_counts),
                    index,
                )
            )
        return indexes

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, aligned start word) for fingerprint pairs within the Hamming radius."""
        hashes = _feature_hashes(words)
        text_indices = words.text_numbers()
        for batch_start in range(0, len(words), _WINDOW_BATCH_SIZE):
            fingerprints = WindowFingerprints(
                hashes[batch_start : batch_start + _WINDOW_BATCH_SIZE + MAX_WINDOW]
            )
            candidate_counts = Counter()
            for size, items, offsets, index in self._indexes:
                text_windows, item_windows = index.search(
                    fingerprints.of_size(size - 1)[:_WINDOW_BATCH_SIZE]
                )
                starts = batch_start + text_windows
                in_one_text = text_indices[starts] == text_indices[starts + size - 1]
                candidates = np.column_stack(
                    [
                        text_indices[starts],
                        items[item_windows],
                        starts - offsets[item_windows],
                    ]
                )
                candidate_counts.update(map(tuple, candidates[in_one_text].tolist()))
            yield from (candidate for candidate, _ in candidate_counts.most_common())

    def _shingles(self, tokens: pa.Array) -> Counter:
        words = tokens.to_pylist()
        return Counter(
            map(
                " ".join,
                zip(
                    *(words[offset:] for offset in range(self._settings.shingle_words))
                ),
            )
        )

    def _weight(self, shingles: Counter) -> float:
        """Sum the shingles' IDF weights. Those shared by many items, such as instructions, are weak evidence."""
        idf_weights = (
            1 + math.log(self._item_count / self._sharers.get(shingle, 1))
            for shingle in shingles.elements()
        )
        return math.fsum(idf_weights)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the (highest similarity, item_id) of every item that it contains."""
        words = tokenize_normalized(texts)
        best_scores = [{} for _ in range(len(texts))]
        tokens = words.strings()
        item_tokens = self._words.strings()
        shingle_cache = {}
        for text_idx, item_idx, start in self._candidates(words):
            if best_scores[text_idx].get(item_idx) == 1:
                continue
            if item_idx not in shingle_cache:
                shingle_cache[item_idx] = self._shingles(
                    item_tokens[slice(*self._words.bounds[item_idx : item_idx + 2])]
                )
            (text_start, text_end), item_length = (
                words.bounds[text_idx : text_idx + 2],
                self._words.counts[item_idx],
            )
            start = max(min(start, text_end - item_length), text_start)
            window_shingles = self._shingles(
                tokens[start : min(start + item_length, text_end)]
            )
            item_shingles = shingle_cache[item_idx]
            similarity = round(
                self._weight(window_shingles & item_shingles)
                / self._weight(window_shingles | item_shingles),
                12,
            )
            if similarity >= best_scores[text_idx].get(
                item_idx, self._settings.min_similarity
            ):
                best_scores[text_idx][item_idx] = similarity
        results = [
            [
                (similarity, self._item_ids[item_idx])
                for item_idx, similarity in scores.items()
            ]
            for scores in best_scores
        ]
        return pa.array(results, _MATCHES_ARROW_TYPE)


def _shard_benchmark(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> Iterator[BenchmarkShard]:
    """Split the items into shards of bounded size, with the benchmark-wide item count of each shared shingle."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .distinct()
        .withColumn("words", words)
    )
    items = items.filter(F.size("words") >= settings.shingle_words).withColumn(
        "key", F.xxhash64("item_id", "text")
    )
    starts = F.sequence(F.lit(1), F.size("words") - settings.shingle_words + 1)
    shingles = F.transform(
        starts,
        lambda start: F.array_join(
            F.slice("words", start, settings.shingle_words), " "
        ),
    )
    item_shingles = items.select(
        "key", F.explode(F.array_distinct(shingles)).alias("shingle")
    )
    shared_shingles = item_shingles.join(
        item_shingles.groupBy("shingle").count().filter("count > 1"), "shingle"
    ).groupBy("key")
    shared_shingles = shared_shingles.agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", "count"))).alias("shared")
    )
    items = materialize(items.join(shared_shingles, "key", "left").drop("words"))
    item_count, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_shards = math.ceil((total_bytes or 0) / settings.part_bytes)
    for shard_id in range(num_shards):
        yield BenchmarkShard(
            items.filter(F.pmod("key", F.lit(num_shards)) == shard_id).toArrow(),
            item_count,
            settings,
        )


def _with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings,
    matches_col: str,
) -> DataFrame:
    """Add each document's benchmark matches as `matches_col`.

    The first shard is searched inline. Each further shard takes a separate scan, whose hits are materialized and
    joined back.
    """
    match_exprs = (
        make_text_udf(shard.matches, _MATCHES_SCHEMA)("text")
        for shard in _shard_benchmark(benchmark, settings)
    )
    matched = documents.withColumn(
        matches_col, next(match_exprs, F.array().cast(_MATCHES_SCHEMA))
    )
    digest_col = unique_column_name(matched, "digest")
    extra_col = unique_column_name(matched, "more")
    scans = (
        documents.select("text", F.explode(match_expr).alias(extra_col))
        for match_expr in match_exprs
    )
    if not (
        hits := [
            materialize(
                scan.select(F.sha2("text", 256).alias(digest_col), extra_col).distinct()
            )
            for scan in scans
        ]
    ):
        return matched
    hits = reduce(DataFrame.union, hits)
    hits_by_digest = broadcast_if_small(
        materialize(
            hits.groupBy(digest_col).agg(F.collect_list(extra_col).alias(extra_col))
        ),
        hits.count(),
    )
    joined = matched.join(
        hits_by_digest, F.sha2("text", 256) == F.col(digest_col), "left"
    )
    return joined.withColumn(
        matches_col, F.concat(matches_col, F.coalesce(extra_col, F.array()))
    ).drop(digest_col, extra_col)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return doc_id, contaminated, item_ids (sorted) and the highest similarity (0 if no match) for each document.

    `documents` has doc_id and text; `benchmark` has item_id and text. Items that are null or shorter than one shingle
    never match, and neither do null or empty documents. Duplicate items count once; duplicate documents each produce a
    row. The corpus is not shuffled.
    """
    matched = _with_matches(
        documents.select("doc_id", "text"), benchmark, settings, "matches"
    )
    return matched.select(
        "doc_id",
        _has_matches("matches").alias("contaminated"),
        F.array_sort(F.array_distinct("matches.item_id")).alias("item_ids"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags. All other rows, including duplicates, are returned unchanged."""
    matches_col = unique_column_name(documents, "matches")
    return (
        _with_matches(documents, benchmark, settings, matches_col)
        .filter(~_has_matches(matches_col))
        .drop(matches_col)
    )


def _has_matches(matches_col: str) -> Column:
    return F.size(matches_col) > 0
