"""Tests for streaming exact deduplication across micro-batches, restarts and hash collisions."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from wearline.llm import jobs, jobs_sql
from wearline.llm.exact_duplicates import (
    DuplicateIndex,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from wearline.session import BATCH_BYTES

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        for _, text in rows
    ]
    keep_ids = [
        max((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in groups
    ]
    return sort_rows(
        (i, keep_id, len(group), i == keep_id)
        for (i, _), group, keep_id in zip(rows, groups, keep_ids)
    )


@pytest.fixture
def source(tmp_path, configure) -> Path:
    configure({"spark.sql.shuffle.partitions": 2})
    (source_dir := tmp_path / "new files").mkdir()
    return source_dir


def write_source_file(
    source_dir: Path, rows: list[tuple], modified: int | None = None
) -> list[tuple]:
    path, (ids, texts) = source_dir / f"{len(os.listdir(source_dir))}.parquet", zip(
        *rows
    )
    pq.write_table(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())}), path
    )
    if modified is not None:
        os.utime(path, (modified, modified))
    return rows


def test_state_persists_across_batches_restarts_and_failures(
    spark, source, out, configure, monkeypatch
):
    configure({BATCH_BYTES: 1})
    index = DuplicateIndex(spark, str(source), out)
    rows = write_source_file(
        source, [(5, "a"), (9, "b"), (1, None)]
    ) + write_source_file(source, [(7, "a"), (2, "b")])
    assert collect_sorted_rows(
        index.update().groups(), *RESULT_COLUMNS
    ) == reference_duplicate_groups(rows)
    assert len(os.listdir(f"{out}/log")) == 2 and list(
        Path(out, "checkpoint", "state").rglob("*.zip")
    )

    late_rows = write_source_file(
        source, [(8, "a"), (3, ""), (4, "A")], modified=86_400
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="not callable"):
        patch.setattr(DuplicateIndex, "_fetch", None)
        index.update()
    assert collect_sorted_rows(
        index.groups(), *RESULT_COLUMNS
    ) == reference_duplicate_groups(rows)
    assert collect_sorted_rows(
        index.update().update().groups(), *RESULT_COLUMNS
    ) == reference_duplicate_groups(rows + late_rows)


def test_hash_collisions_are_resolved_by_comparing_full_text(spark, source, out):
    index = DuplicateIndex(
        spark, str(source), out, digest=lambda text: F.length(text).cast("string")
    )
    rows = write_source_file(
        source, [(1, "ab"), (2, "ab"), (3, "xyz"), (4, "xyw"), (5, "long"), (6, "long")]
    )
    index.update()
    rows += write_source_file(source, [(7, "cd"), (8, "xyz")])
    assert collect_sorted_rows(
        index.update().groups(), *RESULT_COLUMNS
    ) == reference_duplicate_groups(rows)


def test_processed_file_without_digest_match_is_not_reread(spark, source, out):
    index = DuplicateIndex(spark, str(source), out)
    rows = write_source_file(source, [(1, "a")]) + write_source_file(source, [(2, "b")])
    index.update()
    # Corrupt the file so that any attempt to read it fails.
    (source / "0.parquet").write_bytes(b"no longer a table")
    rows += write_source_file(source, [(3, "b")])
    assert collect_sorted_rows(
        index.update().groups(), *RESULT_COLUMNS
    ) == reference_duplicate_groups(rows)


@pytest.mark.usefixtures("tiny_limits", "source")
def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "twice"),
        (4, "twice"),
        (None, "twice"),
        (None, "alone"),
    ]
    rows += [
        (5, long_text),
        (6, long_text),
        (7, f"{long_text}."),
        *((i, "hot") for i in range(10, 400)),
    ]
    documents = with_conflicting_columns(table(spark, rows))
    groups = exact_duplicate_groups(documents)
    assert collect_sorted_rows(groups, *RESULT_COLUMNS) == reference_duplicate_groups(
        rows
    )
    assert (
        groups.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256(b"").hexdigest()
    )
    deduped_df = drop_exact_duplicates(documents)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df, "doc_id")) == (
        documents.columns,
        sort_rows(zip([2, 3, 4, None, 6, 7, 399])),
    )


def test_job_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        jobs.exact_dedup(spark, medium_data),
        run_sql(medium_data, jobs_sql.EXACT_DUPLICATE_GROUPS_SQL),
    )
