"""Corpus queries that apply each operator, with production settings, to a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard,
    language_id,
    line_dedup,
    main_text,
    mixing,
    perplexity,
    pieces,
    toxicity,
)
from patronage.llm.columns import collapse_white_space, is_held_out, text_or_empty
from patronage.llm.steps import filter_by_ids
from patronage.operators.joins import null_safe_join

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def compute_mix_targets(doc_sizes: DataFrame) -> DataFrame:
    """Compute per-source targets with cyclic weights 5, 2 and 1, a budget of 150% of all words and at most 2 epochs."""
    return mixing.compute_source_targets(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, (5, 2, 1)),
        total_share=1.5,
        max_epochs=2,
    )


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each row's token ids, token count, and whether the ids decode back to the original text.

    The model is loaded from the ``TOKENIZER_DIR`` directory unless ``model_path`` is given.
    """
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a model path, or set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}."
        )
    model = pieces.load_model(
        model_path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return pieces.encode_with_round_trip_check(docs, model).select(
        "doc_id", "token_ids", n_tokens, "round_trip"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    doc_sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = compute_mix_targets(doc_sizes)
    spans = mixing.mix(doc_sizes, targets)
    doc_totals = spans.groupBy("id").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
    )
    joined = (
        null_safe_join(doc_sizes, targets, ["source"], "inner")
        .join(doc_totals, "id", "left")
        .fillna({"taken": 0})
    )
    return joined.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_slot",
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), model_path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding held-out labels from training."""
    docs, labels = (
        read_table(spark, data_dir, table_name)
        for table_name in ("documents", "labels")
    )
    scored = toxicity.score(
        docs, toxicity.fit(docs, labels.filter(~is_held_out("doc_id")))
    )
    held_out = is_held_out("doc_id")
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_windows",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, excluding held-out rows from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~is_held_out("doc_id")))
    )
    held_out = is_held_out("doc_id")
    n_spans = F.size("spans").cast("long")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        n_spans.alias("n_spans"),
    )


def extract_page_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Extract each page's main text and its length, using a model trained on pages with a known ``text``."""
    extracted = main_text.extract_main_text(pages, main_text.fit(labelled_pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity and flag the best 90% of documents in each language.

    The reference corpus consists of all documents that are labelled as high quality and are not held out.
    """
    docs, labels = (
        read_table(spark, data_dir, table_name)
        for table_name in ("documents", "labels")
    )
    reference_labels = labels.filter((F.col("quality") == 1) & ~is_held_out("doc_id"))
    model = perplexity.fit(
        filter_by_ids(docs.select("doc_id", "text"), reference_labels, "doc_id")
    )
    return perplexity.classify_by_perplexity(docs, model, keep_share=0.9)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard.find_jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and group at cosine similarity >= 0.93 within its label, with the audited recall.

    Recall is null if a brute-force comparison of all vectors yields no edges for the search to find.
    """
    graph = embedding_dedup.build_similarity_graph(
        read_table(spark, data_dir, "embeddings"), embedding_dedup.SearchConfig(0.93)
    )
    return embedding_dedup.find_near_duplicates(graph).withColumn(
        "audited_recall", F.lit(graph.recall).cast("double")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 digest of its normalised text."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select(
        "doc_id",
        F.sha2(collapse_white_space(text_or_empty("text")), 256).alias("text_sha256"),
    )
    return exact_dedup.find_exact_duplicates(docs).join(digests.distinct(), "doc_id")


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and return line counts and a digest of each remaining text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_documents=10, keep_first=False)
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
