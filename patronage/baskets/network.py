"""The co-purchase network: a product graph whose edges are weighted by the number of shared delivered baskets.

Pair generation is quadratic in basket size, so it is limited to baskets up to a fixed size. Larger (bulk) baskets
are still counted exactly: products that appear in exactly the same bulk baskets form a *block*. All product pairs
between two blocks share the same number of bulk baskets, so the overlap is counted once per block pair. A basket
of a million products thus reduces to one block and one overlap. Overlaps are reduced to the top few per block
in the task that counts them, so they are never shuffled or materialized.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.groups import (
    get_shuffle_partitions,
    spread,
    top_per_group,
    union_all,
)
from patronage.operators.joins import HotKeys, hot_keys, matching, salted_join
from patronage.sales import filter_orders_by_status
from patronage.shop import Shop
from patronage.sources.scratch import materialize

MAX_PAIRWISE_BASKET_SIZE = 300
_BLOCKS_PER_LIST = 1000

PAIR_COLUMNS = ("product_id", "other_product_id")


def _stack_both_directions() -> Column:
    return F.stack(F.lit(2), *PAIR_COLUMNS, *reversed(PAIR_COLUMNS)).alias(
        *PAIR_COLUMNS
    )


def materialize_basket_items(shop: Shop) -> DataFrame:
    """Materialize the distinct products of each delivered order."""
    lines = shop.order_items.select("order_id", "product_id").dropna()
    return materialize(
        matching(lines.distinct(), filter_orders_by_status(shop.orders), "order_id")
    )


class CoPurchaseNetwork:
    """Co-purchase graph of a shop's delivered orders, with ordinary and bulk baskets handled separately."""

    def __init__(
        self, shop: Shop, *, largest_paired_basket: int = MAX_PAIRWISE_BASKET_SIZE
    ):
        self.items = materialize_basket_items(shop)
        basket_sizes = self.items.groupBy("order_id").agg(F.count("*").alias("size"))
        self._bulk_baskets = materialize(
            basket_sizes.filter(F.col("size") > largest_paired_basket)
        )
        self.has_bulk = not self._bulk_baskets.isEmpty()

    @cached_property
    def bulk_items(self) -> DataFrame:
        """The products in bulk baskets, each with its ``order_id`` and basket ``size``."""
        return materialize(self.items.join(self._bulk_baskets, "order_id"))

    def ordinary_pairs(self) -> DataFrame:
        """Return every product pair in non-bulk baskets, in both directions, with its ``shared_orders`` count."""
        items = (
            self.items.join(self._bulk_baskets, "order_id", "left_anti")
            if self.has_bulk
            else self.items
        )
        baskets = items.groupBy("order_id").agg(
            F.sort_array(F.collect_list("product_id")).alias("basket")
        )
        remaining_products = F.slice("basket", F.col("index") + 2, F.size("basket"))
        pairs = (
            baskets.select(
                "basket", F.posexplode("basket").alias("index", "product_id")
            )
            .select(
                "product_id", F.explode(remaining_products).alias("other_product_id")
            )
            .groupBy(*PAIR_COLUMNS)
            .agg(F.count("*").alias("shared_orders"))
        )
        return pairs.select(_stack_both_directions(), "shared_orders")

    def top_partners(self, limit: int = 5) -> DataFrame:
        """Return each product's exact top ``limit`` co-purchased products by shared basket count."""
        rank_order = [F.desc("shared_orders"), "other_product_id"]
        candidates = self.ordinary_pairs()
        if self.has_bulk:
            # A partner that co-occurs only in bulk baskets can qualify only if it also ranks at the top for the block.
            # Block-level rankings keep limit + 1 entries because they include the product itself.
            members = self._blocks.select("product_id", "block").toDF(
                "other_product_id", "other_block"
            )
            top_ids = top_per_group(
                members, ["other_block"], ["other_product_id"], limit + 1, "place"
            ).drop("place")
            top_blocks = materialize(self._closest_blocks(limit + 1))
            block_partners = salted_join(
                top_blocks.withColumnRenamed("in_bulk", "shared_orders"),
                top_ids,
                "other_block",
            )
            top_by_block = top_per_group(
                block_partners, ["block"], rank_order, limit + 1, "place"
            )
            bulk_pairs = self._blocks.join(materialize(top_by_block), "block").filter(
                "product_id != other_product_id"
            )
            pair_totals = self._with_bulk_overlap(materialize(candidates)).withColumn(
                "shared_orders", F.col("shared_orders") + F.col("in_bulk")
            )
            all_pairs = union_all(
                df.select(*PAIR_COLUMNS, "shared_orders")
                for df in (pair_totals, bulk_pairs)
            )
            candidates = all_pairs.groupBy(*PAIR_COLUMNS).agg(
                F.max("shared_orders").alias("shared_orders")
            )

        basket_counts = self.items.groupBy("product_id").agg(
            F.count("*").alias("baskets")
        )
        partners = top_per_group(
            candidates, ["product_id"], rank_order, limit, "pair_rank"
        )
        return partners.join(basket_counts, "product_id").select(
            "product_id",
            "pair_rank",
            "other_product_id",
            "shared_orders",
            (F.col("shared_orders") / F.col("baskets")).alias("confidence"),
        )

    def degrees(self, ordinary_pairs: DataFrame) -> DataFrame:
        """Compute each non-isolated product's ``neighbors`` count and total ``link_weight``, including bulk baskets."""
        pairs = ordinary_pairs.withColumnRenamed("shared_orders", "link_weight")
        contributions = [pairs.withColumn("neighbors", F.lit(1))]
        if self.has_bulk:
            block_degrees = (
                self._overlaps()
                .groupBy("slice", "block")
                .agg((F.sum("members") - 1).alias("neighbors"))
            )
            contributions = [
                self._with_bulk_overlap(pairs).withColumn(
                    "neighbors", (F.col("in_bulk") == 0).cast("long")
                ),
                self._blocks.join(materialize(block_degrees), "block"),
                self.bulk_items.withColumn("link_weight", F.col("size") - 1),
            ]
        sums = (F.sum(name).alias(name) for name in ("neighbors", "link_weight"))
        return union_all(contributions).groupBy("product_id").agg(*sums)

    @cached_property
    def _blocks(self) -> DataFrame:
        """Each bulk product's ``bulk_baskets`` count and block id, a 128-bit fingerprint of that set of baskets."""
        hashes = (
            F.bit_xor(F.xxhash64(F.lit(seed), "order_id")).cast("string")
            for seed in (1, 2)
        )
        block_id = F.concat_ws(":", *hashes).alias("block")
        basket_count = F.count("*").alias("bulk_baskets")
        return materialize(
            self.bulk_items.groupBy("product_id").agg(block_id, basket_count)
        )

    @cached_property
    def _hot(self) -> HotKeys:
        return dict.fromkeys(
            PAIR_COLUMNS, hot_keys(self.items, "product_id")["product_id"]
        )

    def _overlaps(self) -> DataFrame:
        """Count shared bulk baskets per co-occurring block pair, including self-pairs. Do not materialize the result.

        Blocks are hash-partitioned into slices, and each slice receives the block lists of the baskets it appears in.
        Pairs are only generated after that shuffle. Each row also has the other block's ``members`` count and its
        smallest product id, ``first``.
        """
        min_product_id = F.min("product_id").alias("product_id")
        blocks = self._blocks.groupBy("block").agg(
            F.count("*").alias("members"), min_product_id
        )
        basket_blocks = materialize(
            salted_join(self.bulk_items, blocks, "product_id", hot=self._hot)
        )
        chunk_id = F.pmod(F.xxhash64("block"), F.ceil(F.col("size") / _BLOCKS_PER_LIST))
        slice_id = F.pmod(
            F.hash("block"), F.lit(get_shuffle_partitions(basket_blocks.sparkSession))
        ).alias("slice")
        other_block = F.struct(
            F.col("block").alias("other_block"),
            "members",
            F.col("product_id").alias("first"),
        )
        left_blocks = basket_blocks.groupBy("order_id", slice_id).agg(
            F.collect_list("block").alias("own")
        )
        right_blocks = basket_blocks.groupBy("order_id", chunk_id).agg(
            F.collect_list(other_block).alias("others")
        )
        joined = spread(left_blocks.join(right_blocks, "order_id"), "slice").withColumn(
            "block", F.explode("own")
        )
        pairs = joined.select("slice", "block", F.inline("others"))
        return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("in_bulk"))

    def _closest_blocks(self, count: int) -> DataFrame:
        """Return each block's top ``count`` blocks by overlap, which together contain its top ``count`` partners."""
        overlap_window = Window.partitionBy("slice", "block").orderBy(
            F.desc("in_bulk"), "first"
        )
        ranked = self._overlaps().withColumn(
            "rank", F.row_number().over(overlap_window)
        )
        return ranked.filter(F.col("rank") <= count).select(
            "block", "other_block", "in_bulk"
        )

    def _with_bulk_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add ``in_bulk``, the number of shared bulk baskets, to materialized pairs.

        Each pair is expanded to the bulk baskets of its less frequent product, then semi-joined on the other product.
        """
        with_counts = pairs.select(*PAIR_COLUMNS)
        for join_key in PAIR_COLUMNS:
            basket_counts = self._blocks.select("product_id", "bulk_baskets").toDF(
                join_key, f"{join_key}_baskets"
            )
            with_counts = salted_join(
                with_counts, basket_counts, join_key, hot=self._hot
            )
        oriented = with_counts.filter(
            "(product_id_baskets, product_id) < (other_product_id_baskets, other_product_id)"
        )
        expanded = salted_join(oriented, self.bulk_items, "product_id", hot=self._hot)
        partners = self.bulk_items.withColumnRenamed(*PAIR_COLUMNS)
        overlaps = (
            expanded.join(partners, ["other_product_id", "order_id"], "left_semi")
            .groupBy(*PAIR_COLUMNS)
            .count()
        )
        symmetric_overlaps = overlaps.select(
            _stack_both_directions(), F.col("count").alias("in_bulk")
        )
        return pairs.join(symmetric_overlaps, list(PAIR_COLUMNS), "left").fillna(
            {"in_bulk": 0}
        )
