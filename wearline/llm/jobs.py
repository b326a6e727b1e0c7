"""Job entry points that each run one operator over a full table in a data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.decontamination import find_contamination
from wearline.llm.exact_duplicates import DuplicateIndex
from wearline.llm.html_text import extract_main_text
from wearline.llm.identifiers import IDENTIFIER_FORMATS
from wearline.llm.language_id import fit_language_identifier
from wearline.llm.language_model import fit_language_model
from wearline.llm.mixing import cyclic_weights, plan_mix
from wearline.llm.near_duplicates import near_duplicate_groups
from wearline.llm.personal_data import DISCOVERED_KIND, find_personal_data
from wearline.llm.quality import fit_quality_classifier
from wearline.llm.token_counts import count_tokens
from wearline.operators.skew import repartition_small_scan
from wearline.sources.folders import resolve_job_folder
from wearline.sources.locations import DataLocation, Locations

SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(
    spark: SparkSession, data: DataLocation, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(Locations.of(data).path(table))


def prepare_for_text_processing(df: DataFrame) -> DataFrame:
    """Repartition a small table across the cores, and use small Arrow batches unless the session already sets a size.

    With Spark's default size, a batch of texts takes tens of megabytes in both the JVM and the Python worker of every
    task. The setting is left on the session because it is only read at execution time.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return repartition_small_scan(df)


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def html_extraction(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = prepare_for_text_processing(read_corpus_table(spark, data, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def source_mixing(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Plan how many words to take from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    return plan_mix(
        prepare_for_text_processing(read_corpus_table(spark, data)), SOURCE_WEIGHTS
    )


def token_counts(
    spark: SparkSession,
    data: DataLocation,
    tokenizer_path: str | None = None,
    context_tokens: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context window.

    The tokenizer defaults to $TOKENIZER_DIR/byte_bpe_50k.json.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(
        prepare_for_text_processing(read_corpus_table(spark, data)), path
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > context_tokens).alias("over_limit"),
    )


def exact_dedup(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. Reruns with the same `output_dir` ingest only new files."""
    folder = resolve_job_folder(spark, output_dir, "exact_dedup")
    return (
        DuplicateIndex(spark, Locations.of(data).path("documents"), folder)
        .update()
        .groups()
    )


def simhash_dedup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        prepare_for_text_processing(read_corpus_table(spark, data))
    ).drop("text_sha256")


def lm_scoring(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score each document's log10 probability with a language model trained on the corpus, holding out a seventh."""
    documents = prepare_for_text_processing(read_corpus_table(spark, data))
    is_held_out = _in_fold(7, 2)
    scores = fit_language_model(documents.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def language_id(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Predict each document's language with a classifier trained on the corpus's own labels, holding out a third."""
    documents = prepare_for_text_processing(read_corpus_table(spark, data))
    is_held_out = _in_fold(3, 1)
    predictions = fit_language_identifier(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def decontamination(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the benchmark items that each document contains."""
    documents = prepare_for_text_processing(read_corpus_table(spark, data))
    return find_contamination(documents, read_corpus_table(spark, data, "benchmark"))


def quality_classifier(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each document's probability of being high quality, learned without labels, and whether it is kept."""
    documents = prepare_for_text_processing(read_corpus_table(spark, data))
    return (
        fit_quality_classifier(documents)
        .classify(documents)
        .select("doc_id", "score", "kept")
    )


def personal_data(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report each document's PII: counts and a digest of the known-format spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_format_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    digest = F.sha2(format_spans(known_format_spans), 256).alias("base_sha256")
    spans = format_spans(F.col("spans")).alias("spans")
    return find_personal_data(read_corpus_table(spark, data)).select(
        "doc_id", *map(count_spans, IDENTIFIER_FORMATS), digest, spans
    )
