"""Tests for personal data (PII) detection. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from tests.llm.corpus import (
    numbered,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from wearline.llm import jobs
from wearline.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapSettings,
    find_personal_data,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans_by_document(documents, **options) -> list[tuple]:
    rows = find_personal_data(documents, **options).collect()
    return sort_rows(
        (row.doc_id, [tuple(span)[:3] for span in row.spans]) for row in rows
    )


def collect_discovered_identifiers(spark, texts: list[str], **options) -> set[str]:
    spans_by_doc = collect_spans_by_document(numbered(spark, texts), **options)
    return {
        texts[i][start:end]
        for i, spans in spans_by_doc
        for kind, start, end in spans
        if kind == DISCOVERED_KIND
    }


def test_structured_spans_match_reference_patterns(spark):
    fragments = "a@b.cc _ @ . - + % 😀 é 1 007 256 10.0.0.1 4111111111111111 +1 (202) 555-0143 99999999999".split()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=30)) for _ in range(1_500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "4111-1111 1111 1111",
        "0000000000001.2.3.4",
    ]
    spans_by_doc = collect_spans_by_document(numbered(spark, texts))
    structured_spans = [
        (i, [span for span in spans if span[0] != DISCOVERED_KIND])
        for i, spans in spans_by_doc
    ]
    assert structured_spans == sort_rows(enumerate(map(plain_spans, texts)))


def test_bootstrapping_iteratively_discovers_identifiers_from_seeds(spark):
    texts = [f"Please write to user{n}@example.org" for n in range(8)]
    texts += [f"Or write to handle_{n}" for n in range(5)] + [
        f"Account name: handle_{n}" for n in range(5)
    ]
    texts += [
        "ACCOUNT NAME: zq_4471",
        "Later, zq_4471 left.",
        "Built with version 10.42b",
        "Write to everyone",
    ]
    assert collect_discovered_identifiers(spark, texts) == {
        f"handle_{n}" for n in range(5)
    } | {"zq_4471"}


def test_learns_no_patterns_from_common_words_ambiguous_contexts_or_duplicates(spark):
    texts = [f"{generate_text(n, 300)} the user{n}@example.org" for n in range(8)] + [
        "Back in the 1990s"
    ]
    texts += [f"Invoice 10.0.0.{n}" for n in range(3)] + [
        f"Invoice A-100{n}" for n in range(9)
    ]
    texts += ["Ask for bob@example.org"] * 50 + ["Ask for room_101"]
    assert collect_discovered_identifiers(spark, texts) == set()


def test_extra_seeds_bootstrap_new_identifier_type(spark):
    seeds = table(spark, [(f"PX-100{n}",) for n in range(4)], "value string")
    texts = [f"Patient number PX-100{n}." for n in range(6)]
    assert collect_discovered_identifiers(spark, texts, extra_seeds=seeds) == {
        f"PX-100{n}" for n in range(6)
    }


def test_labelled_credentials_seed_discovery_of_unlabelled_credentials(spark):
    keys = [f"made-up-key-000{n}" for n in range(5)]
    texts = [
        f'API_KEY = "{keys[0]}"',
        f'{{"accessToken": "{keys[1]}"}}',
        f"password={keys[2]}&next",
    ]
    texts += [f"Bearer {key}" for key in keys[:4]]
    texts += [f"Commit {keys[4]}", "password: 123456", "secret: misunderstanding"]
    assert collect_discovered_identifiers(spark, texts) == set(keys[:4])
    assert (
        collect_discovered_identifiers(
            spark, texts, settings=BootstrapSettings(seed_labels=())
        )
        == set()
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(
        [
            "7" * 300_000,
            "x" * 300_000,
            "a." * 100_000,
            "+1" + "(" * 100_000,
            "me@example.org",
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 a@b.cc"),
        (3, "😀 a@b.cc"),
        (None, long_text),
        (5, "é 10.0.0.1 " * 20_000),
    ]
    expected = [(i, plain_spans(text)) for i, text in rows if i] + [
        (None, [("email", len(long_text) - 14, len(long_text))])
    ]
    assert collect_spans_by_document(
        with_conflicting_columns(table(spark, rows))
    ) == sort_rows(expected)
    assert find_personal_data(table(spark, [])).isEmpty()


def test_job_hashes_structured_spans_and_reports_credentials(spark, medium_data):
    expected = []
    for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        spans = plain_spans(row["text"])
        structured_spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        spans += [
            (DISCOVERED_KIND, *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', row["text"] or "")
        ]
        all_spans_str = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(structured_spans_str.encode()).hexdigest(),
                all_spans_str,
            )
        )
    assert any(DISCOVERED_KIND in row[-1] for row in expected)
    assert collect_sorted_rows(jobs.personal_data(spark, medium_data)) == sort_rows(
        expected
    )
