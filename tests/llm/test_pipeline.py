"""Tests for the pipeline stages on synthetic data and the named queries on the sample tables."""

from collections import Counter

import pytest

import corpus_pipeline
from patronage.definitions import load_sql_definitions
from patronage.llm import queries
from tests.llm.corpus import documents, generate_text
from tests.support import assert_matches_sql, sample_dir

CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 100, lang), lang, f"s{doc_id % 4}")
    for doc_id, lang in enumerate(["aa", "cc"] * 20)
]
CLEAN_DOCUMENTS += [
    (40, generate_text(40, 30_000), None, None),
    (41, generate_text(41, 100), "aa", None),
]
WITHOUT_LANGUAGE = [
    (50, None, "aa", "s0"),
    (51, "", None, "s1"),
    (52, "12 345", "aa", "s0"),
]
EXACT_DUPLICATES = [
    (60, CLEAN_DOCUMENTS[0][1].replace(" ", "\n"), "aa", "s1"),
    (None, generate_text(60, 50), "aa", "s1"),
    CLEAN_DOCUMENTS[5],
]
NEAR_DUPLICATES = [
    (70, CLEAN_DOCUMENTS[1][1] + " дали", "cc", "s2"),
    (71, CLEAN_DOCUMENTS[2][1].upper(), "aa", "s2"),
]


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    docs_df, ids_by_stage = (
        documents(
            spark,
            CLEAN_DOCUMENTS + WITHOUT_LANGUAGE + EXACT_DUPLICATES + NEAR_DUPLICATES,
        ),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["language_id"] == Counter(
        row[0] for row in CLEAN_DOCUMENTS + EXACT_DUPLICATES + NEAR_DUPLICATES
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        row[0] for row in CLEAN_DOCUMENTS + NEAR_DUPLICATES
    )
    assert ids_by_stage["jaccard_join"] == Counter(row[0] for row in CLEAN_DOCUMENTS)
    assert (
        ids_by_stage["source_mix"].keys() <= ids_by_stage["jaccard_join"].keys()
        and max(ids_by_stage["source_mix"].values()) == 2
    )
    assert (
        ids_by_stage["sentencepiece"] == ids_by_stage["source_mix"]
        and docs_df.filter("NOT round_trip OR n_tokens = 0").isEmpty()
    )


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(corpus_pipeline.STAGES).values(), [0, 1, 2, 0, 4]))
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, stage, kept):
    assert (
        stage(
            spark, documents(spark, [(1, None), (1, None), (2, ""), (None, None)]), ""
        ).count()
        == kept
    )


def test_pipeline_handles_empty_input_and_does_not_overwrite_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    argv = [str(tmp_path), str(tmp_path / "tokens")]
    corpus_pipeline.main(argv)
    assert spark.read.parquet(argv[1]).count() == 0
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)


@pytest.mark.parametrize("query", [queries.exact_copies, queries.common_lines_removed])
def test_query_matches_reference_sql(spark, query):
    assert_matches_sql(
        query(spark, sample_dir("sf0.01")),
        load_sql_definitions()[query.__name__],
        sample_dir("sf0.01"),
    )


@pytest.mark.parametrize(
    ("query", "table", "is_right", "accuracy"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.98),
    ],
)
def test_held_out_accuracy_on_sample_tables(spark, query, table, is_right, accuracy):
    data_dir = sample_dir("sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, table), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy
