"""Tests for joining n-grams to shards with a hot key that appears in every document."""

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from patronage.llm.shards import join_shards
from tests.support import assert_same_rows


def test_hot_key_is_sent_to_its_shard_once_per_slice(spark):
    class RequestCounter:
        def cut(self, docs):
            return (
                docs.select(["id"]),
                np.zeros(len(docs), np.int64),
                np.arange(len(docs), dtype=np.int32),
            )

        def route(self, keys, salt):
            return keys

        def answer(self, table, requests):
            [request] = requests
            yield request._replace(
                keys=request.keys + request.values.sum(),
                values=np.full_like(request.keys, len(request.keys)),
            )

        def gather(self, header, row_indices, keys, values):
            return pa.record_batch(
                {
                    "id": header["id"].take(row_indices),
                    "documents": keys,
                    "requests": values,
                }
            )

    docs_df = spark.range(0, 9000, numPartitions=3).selectExpr("id", "'same' AS text")
    result_df = join_shards(
        docs_df,
        RequestCounter(),
        4,
        StructType.fromDDL("id long, documents long, requests long"),
    )
    assert_same_rows(result_df, [(doc_id, 9000, 3) for doc_id in range(9000)])
