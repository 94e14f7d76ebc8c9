"""Tests for line-level deduplication against a brute-force reference."""

import random
import re

import pytest

from patronage.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import documents, get_physical_plan
from tests.support import assert_same_rows

LINES = [
    "Menu",
    " menu\r",
    "\tMENU\v",
    "Élan",
    "élan",
    "ÉLAN",
    "",
    "  ",
    "menu ",
    *map(str, range(60)),
]


def make_edge_case_rows():
    rng = random.Random(1)
    rows = [
        (doc_id, "\n".join(rng.choices(LINES, k=rng.randint(1, 6))))
        for doc_id in range(40)
    ]
    long_text = "\n".join(
        "menu" if i in (0, 63, 64, 700, 19_999) else f"own {i}" for i in range(20_000)
    )
    return [
        *rows,
        (40, None),
        (41, ""),
        (42, "\n"),
        (43, long_text),
        (44, "only here\n" * 9),
        (-1, "0\n0\nmenu"),
    ]


def brute_force(rows, min_documents, keep_first):
    def normalize(line):
        return line.encode().strip().lower()

    occurrences = {}
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences.setdefault(normalize(line), []).append((doc_id, position))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if not normalize(line)
            or len({source_doc_id for source_doc_id, _ in occurrences[normalize(line)]})
            < min_documents
            or (keep_first and min(occurrences[normalize(line)]) == (doc_id, position))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "room"),
    [(3, False, 10**6), (2, True, 0), (1, True, 10**6)],
)
def test_matches_brute_force_with_duplicate_rows(
    spark, min_documents, keep_first, room
):
    rows = make_edge_case_rows() + make_edge_case_rows()[-2:] * 3
    docs = documents(spark, rows)
    bitmaps = build_keep_bitmaps(
        docs, min_documents=min_documents, keep_first=keep_first
    )
    assert_same_rows(
        apply_bitmaps(docs, bitmaps, broadcast_bytes=room),
        brute_force(rows, min_documents, keep_first),
    )


def test_sparse_bitmap_omits_words_with_all_bits_set(spark):
    text = "\n".join("menu" if i in (1, 640) else f"own {i}" for i in range(5000))
    [row] = build_keep_bitmaps(documents(spark, [(1, "menu"), (2, text)])).collect()
    assert (row.doc_id, [tuple(entry) for entry in row.keep_bitmap]) == (
        2,
        [(0, ~2), (9, ~1)],
    )


def test_row_with_null_id_is_unchanged_and_excluded_from_document_frequency(spark):
    docs = documents(spark, [(None, "menu"), (1, "menu")])
    actual = apply_bitmaps(docs, build_keep_bitmaps(docs, keep_first=False))
    assert_same_rows(actual, [(None, "menu", 1, 0), (1, "menu", 1, 0)])


def test_empty_input_plan_uses_range_partitioning_and_no_python_udfs(
    spark, stored_plans
):
    docs = documents(spark, [])
    result = apply_bitmaps(docs, build_keep_bitmaps(docs))
    plans = "".join([*stored_plans, get_physical_plan(result)])
    assert (
        result.count() == 0
        and "rangepartitioning" in plans
        and not re.search("Python|Pandas|InArrow", plans)
    )
