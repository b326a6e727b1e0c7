"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes (spark, docs, sf_dir), processes all input documents, and returns the retained rows with their columns
unchanged; the last stage adds `copy_no`. `sf_dir` is the directory containing the input tables. Empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wearline.llm.decontamination import drop_contaminated
from wearline.llm.exact_duplicates import drop_exact_duplicates
from wearline.llm.jobs import (
    SOURCE_WEIGHTS,
    prepare_for_text_processing,
    read_corpus_table,
)
from wearline.llm.mixing import mix_sources
from wearline.llm.near_duplicates import drop_near_duplicates
from wearline.llm.quality import fit_quality_classifier
from wearline.session import build_session
from wearline.sources.folders import resolve_job_folder, write_and_reload


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null or blank texts. Duplicate rows get the same result."""
    docs = prepare_for_text_processing(docs)
    return fit_quality_classifier(docs).keep(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(prepare_for_text_processing(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table in `sf_dir`. Null texts never match."""
    return drop_contaminated(
        prepare_for_text_processing(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to match its target weight."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_classifier", keep_good_text),
    ("exact_dedup", keep_one_copy),
    ("simhash_dedup", keep_one_variant),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to Parquet and reloading it for the next."""
    job_dir = resolve_job_folder(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for each stage's documents")
    given = parser.parse_args()
    run_pipeline(build_session("corpus_pipeline"), given.data, given.output)
