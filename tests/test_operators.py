"""Tests for distributed operators against standard window functions and brute-force results."""

from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators import communities
from patronage.operators.communities import find_communities
from patronage.operators.components import connected_components
from patronage.operators.groups import repeat_rows, top_per_group
from patronage.operators.joins import null_safe_join, matching, anti_join
from patronage.operators.key_ranges import ascending, descending
from patronage.operators.sequence import with_sequence
from patronage.operators.sessions import with_session
from patronage.operators.tiles import Tiling, with_tiles
from patronage.sources.scratch import materialize
from tests.awkward_shop import EDGE_CASE_IDS
from tests.support import assert_same_rows, make_dataframe, collect_tuples

NULLS_LAST_ORDERINGS = (F.asc_nulls_last, F.desc_nulls_last)


def make_people_df(spark, size):
    """Build a DataFrame of people with many tied values, some nulls, and a first and last active month."""
    rng = Random(size)
    ids = [None, *EDGE_CASE_IDS, *(f"u{i}" for i in range(size))][:size]
    values = [rng.choice([1, 1, 1, -3, None, rng.randrange(99)]) for _ in ids]
    rows = [
        (*row, *sorted(rng.choices([1, 2, 4, 4, 4], k=2))) for row in zip(ids, values)
    ]
    return materialize(
        make_dataframe(
            spark, "id string, value bigint, first int, last int", rows
        ).repartition(3)
    )


def get_sort_orders():
    return {
        "up": ascending("value") + ascending("id"),
        "down": descending("value") + ascending("id"),
    }


def with_ntile_asc_desc(df, num_tiles, partition_col):
    windows = (
        Window.partitionBy(partition_col).orderBy(
            sort_fn("value"), F.asc_nulls_last("id")
        )
        for sort_fn in NULLS_LAST_ORDERINGS
    )
    return df.select("*", *(F.ntile(num_tiles).over(window) for window in windows))


@pytest.mark.parametrize(
    "size, tiles", [(0, 4), (3, 4), (10, 1), (10, 4), (3001, 4), (3001, 100)]
)
def test_with_tiles_matches_ntile(spark, size, tiles):
    people_df = make_people_df(spark, size)
    assert_same_rows(
        with_tiles(people_df, get_sort_orders(), tiles),
        with_ntile_asc_desc(people_df, tiles, F.lit(0)),
    )


@pytest.mark.parametrize("size", [5, 3001])
def test_tiling_matches_ntile_per_overlapping_group(spark, size):
    people_df = make_people_df(spark, size)
    tiling = Tiling(
        people_df, get_sort_orders(), 4, groups=(F.col("first"), F.col("last"))
    )
    monthly_df = people_df.withColumn("month", F.explode(F.sequence("first", "last")))
    assert_same_rows(
        tiling.apply(monthly_df, F.col("month")),
        with_ntile_asc_desc(monthly_df, 4, "month"),
    )


def test_with_tiles_rejects_zero_tiles(spark):
    with pytest.raises(ValueError, match="at least 1"):
        with_tiles(spark.range(3), {"tile": ascending("id")}, 0)


@pytest.mark.parametrize("hot_groups", [[], ["hot", "hot", None]])
def test_with_sequence_matches_window_functions(spark, hot_groups):
    rng = Random(0)
    rows = [
        (
            rng.choice([*hot_groups, f"g{rng.randrange(900)}"]),
            step,
            step if rng.random() < 0.01 else None,
        )
        for step in rng.sample(range(10**6), 4000)
    ]
    df = materialize(
        make_dataframe(spark, "owner string, step bigint, value bigint", rows)
    )
    window = Window.partitionBy("owner").orderBy("step")
    expected_df = df.select(
        "step",
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy("owner")),
        F.first("value").over(window),
        F.last("value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lead("value").over(window),
    )
    sequenced_df = with_sequence(
        df, [F.col("step")], within="owner", value=F.col("value")
    )
    assert_same_rows(sequenced_df.select("step", "sequence.*"), expected_df)


def test_with_sequence_computes_lag_and_lead_across_range_boundaries(spark):
    sequenced_df = with_sequence(
        spark.range(5000), [F.col("id")], value=F.col("id")
    ).select("id", "sequence.*")
    ids = [None, *range(5000), None]
    assert_same_rows(
        sequenced_df,
        [(step, step + 1, 5000, 0, ids[step], ids[step + 2]) for step in range(5000)],
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = [f"a{i:03}" for i in Random(0).sample(range(200), 200)]
    star = [f"b{i:03}" for i in range(200)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        ("c1", "c2"),
        ("c2", "c0"),
        ("c0", "c1"),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ["c0", "c1", "c2"])
        for node in component
    ]
    assert_same_rows(
        connected_components(
            make_dataframe(spark, "a string, b string", edges + edges[:9])
        ),
        expected,
    )


def test_hub_node_does_not_merge_adjacent_communities(spark):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcd"]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)]
    edges += [("hub", node, 3) for clique in cliques for node in clique]
    symmetric_edges = edges + [
        (target, source, weight) for source, target, weight in edges
    ]
    community_by_node = dict(
        collect_tuples(
            find_communities(
                make_dataframe(
                    spark,
                    "source string, target string, weight bigint",
                    symmetric_edges,
                )
            )
        )
    )
    assert [
        len({community_by_node[node] for node in clique}) for clique in cliques
    ] == [1, 1, 1, 1]
    assert len({community_by_node[clique[0]] for clique in cliques}) == 4


def test_preaggregating_hub_edges_preserves_weight_sums(spark):
    edges_df = spark.range(600).selectExpr(
        "if(id < 300, 0, id % 7) AS source", "id % 5 AS community", "id AS weight"
    )
    hub_hashes = [edges_df.filter("source = 0").select(F.xxhash64("source")).first()[0]]
    expected_df = edges_df.groupBy("source", "community").sum("weight")
    for known_hubs in ([], hub_hashes):
        assert_same_rows(
            communities._Graph(None, known_hubs).summed(edges_df, "community"),
            expected_df,
        )


def test_community_search_runs_through_all_hierarchy_levels(spark, monkeypatch):
    calls = []
    original_levels = communities._CommunitySearch.levels
    monkeypatch.setattr(
        communities._CommunitySearch,
        "levels",
        lambda *args: calls.append(1) or original_levels(*args),
    )
    # Build nested groups of 2, 4, 8 and 16 nodes, where each level has a third of the previous level's edge weight.
    edges = [
        (node, node ^ 1 << bit, 3 ** (3 - bit))
        for node in range(16 * 40)
        for bit in range(4)
    ]
    community_by_node = dict(
        collect_tuples(
            find_communities(
                make_dataframe(
                    spark, "source bigint, target bigint, weight bigint", edges
                )
            )
        )
    )
    assert len(calls) > 3 and all(
        node // 16 == community // 16 for node, community in community_by_node.items()
    )
    assert len(set(community_by_node.values())) <= 44


def test_session_ends_only_when_gap_is_exceeded(spark):
    start = datetime(2024, 3, 10, 1, 45)
    gap = timedelta(minutes=30)
    timestamps = [
        start,
        start + gap,
        start + 2 * gap,
        start + 3 * gap + timedelta(microseconds=1),
    ]
    events_df = make_dataframe(
        spark, "account string, time timestamp_ntz", [("a", ts) for ts in timestamps]
    )
    sessions_df = with_session(events_df, "account", start="time", end="time", gap=gap)
    assert_same_rows(
        sessions_df.select("time", "session"), zip(timestamps, [0, 0, 0, 1])
    )


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    counts_df = make_dataframe(
        spark,
        "name string, times bigint",
        [("never", 0), ("once", 1), ("often", 20_001), ("null", None)],
    )
    grouped_copies = repeat_rows(counts_df, F.col("times")).groupBy("name")
    summary_df = grouped_copies.agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert_same_rows(summary_df, [("once", 1, 1, 1), ("often", 20_001, 20_001, 20_001)])


def test_top_per_group_returns_no_extra_rows_for_ties(spark):
    scores_df = make_dataframe(
        spark,
        "team string, name string, score bigint",
        [(None, name, 1) for name in "cab"],
    )
    top_df = top_per_group(scores_df, ["team"], [F.desc("score"), "name"], 2, "place")
    assert_same_rows(top_df.select("name", "place"), [("a", 1), ("b", 2)])


def test_joins_are_null_safe(spark):
    left_df = make_dataframe(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    right_df = make_dataframe(
        spark, "key string, value bigint", [("a", 1), (None, 2), (None, 3), ("", 4)]
    )
    assert_same_rows(matching(left_df, right_df, "key"), [("a",), ("a",), (None,)])
    assert_same_rows(anti_join(left_df, right_df, "key"), [("b",)])
    expected_full_join = [
        ("a", 1),
        ("a", 1),
        ("b", None),
        (None, 2),
        (None, 3),
        ("", 4),
    ]
    assert_same_rows(
        null_safe_join(left_df, right_df, ["key"], "full"), expected_full_join
    )
