"""Tests that an incremental refresh avoids repeated work and matches a full recompute."""

import shutil
from collections.abc import Callable
from functools import partial
from pathlib import Path
from uuid import uuid4

import pytest

from patronage import Shop
from patronage.ledger import ShopWithLedger, replace_clean_table
from patronage.plans import queries
from patronage.schemas import SHOP_TABLES
from patronage.segments import rfm
from tests.support import assert_same_rows, list_parquet_files


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_stored_digest_matches_computed_digest_and_is_invalidated_by_append(
    spark, request, data, tiny_dir, tmp_path
):
    folder = str(tmp_path)
    shop = Shop.from_raw(spark, request.getfixturevalue(data))
    for table in SHOP_TABLES:
        replace_clean_table(shop.table(table), table, folder)
    reopen_shop = partial(
        ShopWithLedger, Shop.from_stored(spark, folder).table, f"{folder}/ledger"
    )
    assert_same_rows(
        rfm.buyer_totals(reopen_shop(tables_dir=folder)), rfm.buyer_totals(shop)
    )
    files_before = list_parquet_files(tmp_path)
    assert reopen_shop().ledger and list_parquet_files(tmp_path) == files_before

    for table in SHOP_TABLES:
        Shop.from_raw(spark, tiny_dir).table(table).write.parquet(
            f"{folder}/{table}", mode="append"
        )
    assert_same_rows(
        rfm.buyer_totals(reopen_shop(tables_dir=folder)),
        rfm.buyer_totals(Shop.from_stored(spark, folder)),
    )
