"""Ad hoc SQL over the tables written by a load or refresh, referenced by name."""

import re
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from patronage.sources import files
from patronage.sources.loading import UnreadableTableError

_TABLE_NAME = re.compile(r"[A-Za-z]\w*")


def register_temp_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register each Parquet table in ``tables_dir`` as a temporary view of the same name, and return the names.

    Views list their files again on every query, so they stay current when a table is overwritten.
    """
    view_names = [
        name
        for name in sorted(
            filter(_TABLE_NAME.fullmatch, files.list_names(spark, tables_dir))
        )
        if any(
            entry.endswith(".parquet") or "=" in entry
            for entry in files.list_names(spark, f"{tables_dir}/{name}")
        )
    ]
    for name in view_names:
        location = f"{tables_dir}/{name}".replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM parquet.`{location}`"
        )
    return view_names


def answer(spark: SparkSession, tables_dir: str, sql_file: str | Path) -> DataFrame:
    """Run the single query in ``sql_file`` in a new session, so that the caller's views are unaffected."""
    session = spark.newSession()
    view_names = register_temp_views(session, tables_dir)
    try:
        return session.sql(Path(sql_file).read_text("utf-8-sig"))
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        table = error.getMessageParameters()["relationName"]
        raise UnreadableTableError(
            f"There is no table {table}. {tables_dir} holds: {', '.join(view_names)}"
        ) from error
