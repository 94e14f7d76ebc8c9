"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to".split(),
    "bb": "sch ung ein ber keit tz ü ach".split(),
    "cc": "да ли не ро ст ве ко жи".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """id size label words lines kept part index block slot row rest key bytes score spans digest epoch word bits
token_ids lang_pred keep_id component_id perplexity threshold n_lines n_links space vector _0 _1""".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in the given synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with conflicting columns, so that every test covers name collisions."""
    return with_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows).coalesce(3)
    )


def brute_force_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component by propagating the minimum node ID until convergence."""
    components, edges = {node: node for node in nodes}, list(edges)
    while any(components[left] != components[right] for left, right in edges):
        for left, right in edges:
            components[left] = components[right] = min(
                components[left], components[right]
            )
    return components


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
