"""Ingest CSV files uploaded by affiliated shops, each with its own header.

The upload log has one row per upload, with the whole file in ``content``. A header-only manifest determines
which uploads to load; their contents are then split into records in parallel.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.csv_text import (
    extract_first_record,
    parse_as,
    split_fields,
    split_records,
)
from patronage.functions.missing import null_if_token
from patronage.operators.groups import first_per_group, spread
from patronage.schemas import SHOP_TABLES, TYPED_SCHEMAS
from patronage.sources.parquet import replace_tables
from patronage.sources.scratch import materialize

LOADED = "loaded"


def _parse_raw_header() -> Column:
    return split_fields(extract_first_record(F.col("content")))


def _standardize_name(name: Column) -> Column:
    return F.translate(F.lower(name), " ", "_")


def explode_header_fields(uploads: DataFrame) -> DataFrame:
    """Return one row per upload and header field, with its standardized name and ``collides`` and ``known`` flags."""
    headers = uploads.select(
        "upload_id", "target_table", _parse_raw_header().alias("header")
    )
    fields = headers.withColumn(
        "columns", F.transform("header", _standardize_name)
    ).select("*", F.posexplode("header").alias("index", "raw_name"))
    name = F.col("columns")[F.col("index")]
    is_known = F.lit(False)
    for table, schema in TYPED_SCHEMAS.items():
        is_known |= (F.col("target_table") == table) & name.isin(schema.names)
    return fields.select(
        "upload_id",
        (F.col("index") + 1).cast("long").alias("field_number"),
        "raw_name",
        name.alias("column_name"),
        (F.size("columns") - F.size(F.array_remove("columns", name)) > 1).alias(
            "collides"
        ),
        is_known.alias("known"),
    )


def build_upload_manifest(
    uploads: DataFrame, persist: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Return each upload's metadata, standardized ``columns`` and ``status``, without its content.

    The status is ``unknown_table``, ``missing`` (no content), ``unreadable`` (no header, or colliding names),
    ``repeat`` (an earlier upload with the same file name was loaded) or ``loaded``. ``persist`` materializes
    the headers so that the contents are read only once.
    """
    headers = uploads.withColumn(
        "columns", F.transform(_parse_raw_header(), _standardize_name)
    )
    error_status = (
        F.when(~F.col("target_table").isin(*SHOP_TABLES), "unknown_table")
        .when(F.col("content").isNull(), "missing")
        .when(F.col("columns").isNull(), "unreadable")
        .when(F.size(F.array_distinct("columns")) < F.size("columns"), "unreadable")
    )
    validated = persist(headers.withColumn("fault", error_status).drop("content"))
    first_valid_uploads = first_per_group(
        validated.filter(F.col("fault").isNull()),
        ["file_name"],
        ["received_at", "upload_id"],
    )
    manifest = validated.join(
        first_valid_uploads.select("upload_id", F.lit(LOADED).alias("status")),
        "upload_id",
        "left",
    )
    return manifest.withColumn(
        "status", F.coalesce("fault", "status", F.lit("repeat"))
    ).drop("fault")


def parse_data_records(
    uploads: DataFrame, manifest: DataFrame | None = None
) -> DataFrame:
    """Parse loaded uploads into one row per data record, with ``record_number``, ``fields`` and header ``columns``."""
    manifest = build_upload_manifest(uploads) if manifest is None else manifest
    loaded = manifest.filter(F.col("status") == LOADED).select("upload_id", "columns")
    contents = spread(
        uploads.select("upload_id", "target_table", "content"), "upload_id"
    )
    # Without the hint, Spark may broadcast the contents and parse them all in the manifest's few partitions.
    records = contents.join(loaded.hint("shuffle_hash"), "upload_id").select(
        "upload_id",
        "target_table",
        "columns",
        F.posexplode(split_records(F.col("content"))).alias("index", "text"),
    )
    return records.filter(F.col("index") > 0).select(
        "upload_id",
        F.col("target_table").alias("table_name"),
        F.col("index").cast("long").alias("record_number"),
        "columns",
        # Wrap the split in explode so that it is evaluated once instead of being inlined into every downstream filter.
        F.explode(F.array(split_fields(F.col("text")))).alias("fields"),
    )


def matches_header_width() -> Column:
    """Check whether a record has the same number of fields as its header."""
    return F.size("fields") == F.size("columns")


def cast_to_table_schema(records: DataFrame, table: str) -> DataFrame:
    """Cast a table's well-formed records to its schema. Missing columns and unparsable values become null."""

    def get_field(name: str) -> Column:
        return null_if_token(
            F.get("fields", F.array_position("columns", name).cast("int") - 1)
        ).alias(name)

    lineage_columns = ["upload_id", "record_number"]
    valid_records = records.filter(
        (F.col("table_name") == table) & matches_header_width()
    )
    raw_values = valid_records.select(
        *lineage_columns, *map(get_field, TYPED_SCHEMAS[table].names)
    )
    return raw_values.select(
        *lineage_columns,
        *(
            parse_as(F.col(field.name), field.dataType).alias(field.name)
            for field in TYPED_SCHEMAS[table]
        ),
    )


def load_uploads(
    uploads: DataFrame, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Overwrite the four tables under ``output_dir`` with the uploads' well-formed records, and return the load log.

    Missing and unreadable files are logged and skipped. With ``strict``, a missing file raises
    ``FileNotFoundError`` before any output is written.
    """
    manifest = materialize(build_upload_manifest(uploads))
    if strict and (missing := manifest.filter(F.col("status") == "missing").first()):
        raise FileNotFoundError(
            f"Upload {missing.upload_id} of {missing.file_name} has no content"
        )

    records = materialize(parse_data_records(uploads, manifest))
    counts = records.groupBy("upload_id").agg(
        F.count_if(matches_header_width()).alias("good_records"),
        F.count_if(~matches_header_width()).alias("bad_records"),
    )
    load_log = manifest.select("upload_id", "file_name", "target_table", "status").join(
        counts, "upload_id", "left"
    )
    tables = {table: cast_to_table_schema(records, table) for table in SHOP_TABLES}
    return replace_tables(tables | {"load_log": load_log.fillna(0)}, output_dir)[
        "load_log"
    ]
