"""Five-stage pipeline that turns raw documents into a mixed and tokenised training corpus.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve their
input columns, whatever their names, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import exact_dedup, jaccard, language_id, mixing
from patronage.llm.columns import is_held_out
from patronage.llm.queries import encode_and_verify, compute_mix_targets, read_table
from patronage.llm.steps import select_one_row_per_id, store
from patronage.sources.files import exists
from patronage.sources.scratch import drop_materialized

MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which no known language accounts for at least 40% of the words.

    This also drops texts that are null or have no letters. The model is fitted on the ``lang`` labels of the rows that
    are not held out, but a row does not need a label to pass the filter. Duplicate rows are all kept or all dropped.
    """
    model = language_id.fit(docs.filter(~is_held_out("doc_id")))
    nested_docs = docs.select("text", F.struct("*").dropFields("text").alias("rest"))
    predictions = language_id.identify_languages(
        nested_docs, model, keep=nested_docs.columns
    )
    return (
        predictions.filter(F.col("score") >= MIN_LANGUAGE_SHARE)
        .select("text", "rest.*")
        .to(docs.schema.toNullable())
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id.

    Null text is treated as empty. Rows with a null id are dropped.
    """
    return select_one_row_per_id(
        docs, exact_dedup.find_exact_duplicates(docs).filter("kept"), "doc_id"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Texts without words match
    nothing and are kept. Rows with a null id are dropped.
    """
    components = jaccard.find_jaccard_components(docs, shingle_words=5, threshold=0.8)
    return select_one_row_per_id(
        docs, components.filter("doc_id = component_id"), "doc_id"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in production mix order, each sampled zero, one or two times.

    A null source is treated as its own source. Duplicate rows count once, and rows without words or an id are excluded.
    """
    sizes = mixing.compute_document_sizes(docs)
    return mixing.get_mixed_documents(
        docs, mixing.mix(sizes, compute_mix_targets(sizes))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, and verify by decoding. Null or empty text yields no token ids."""
    return encode_and_verify(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
        drop_materialized(*materialized)
        materialized = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into a mixed and tokenised training corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if exists(spark, args.output_dir):
        parser.error(f"{args.output_dir} exists already")
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
