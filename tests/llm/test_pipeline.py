"""End-to-end tests for the corpus pipeline, with each stage reading the previous stage's output."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import generate_text, table, with_conflicting_columns

BENCHMARK_ITEM = generate_text(500, 30)


def run_pipeline_on_rows(spark, rows: list[tuple], data_dir: str) -> list:
    with_conflicting_columns(table(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    corpus_pipeline.run_pipeline(spark, data_dir, f"{data_dir}/stages")
    paths = [
        "documents.parquet",
        *(f"stages/{name}" for name, _ in corpus_pipeline.STAGES),
    ]
    return [pq.read_table(f"{data_dir}/{path}") for path in paths]


def test_each_stage_drops_only_expected_documents(spark, out):
    long_text = generate_text(600, 20_000)
    rows = [
        (i, generate_text(i, 40 + i), "en", ("web", "web", "books", None)[i % 4])
        for i in range(100)
    ]
    # Simulate low-quality text with uppercase words and exclamation marks.
    low_quality_rows = [
        (100 + i, generate_text(700 + i, 50).upper().replace(" ", "!! "))
        for i in range(10)
    ] + [(110, None), (111, "")]
    rows += [
        *low_quality_rows,
        rows[1],
        (120, rows[2][1]),
        (130, long_text),
        (131, f"{long_text} more"),
        (132, rows[3][1].lower()),
    ]
    rows += [
        (140, f"{generate_text(800, 90)} {BENCHMARK_ITEM}"),
        (None, generate_text(801, 70)),
    ]
    *tables, mixed = run_pipeline_on_rows(spark, rows, out)

    ids = [stage["doc_id"].to_pylist() for stage in tables]
    dropped_ids = [set(before) - set(after) for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [set(range(100, 112)), {2}, {131, 132}, {140}]
    assert len(ids[2]) == len(set(ids[2]))
    assert {tuple(stage.column_names) for stage in tables} == {
        tuple(mixed.column_names[:-1])
    }
    assert (
        set(mixed["doc_id"].to_pylist()) <= set(ids[-1])
        and max(mixed["copy_no"].to_pylist()) == 3
    )


def test_empty_corpus_produces_empty_outputs(spark, out):
    assert [stage.num_rows for stage in run_pipeline_on_rows(spark, [], out)] == [0] * 6
