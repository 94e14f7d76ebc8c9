"""Tests that evaluate each model on holdout data against its heuristic baseline."""

from collections import Counter
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage import Shop
from patronage.cohorts.retention import cohort_retention
from patronage.models import (
    behavior,
    categories,
    linear,
    propensity,
    queries,
    recommendations,
    retention,
    uplift,
)
from patronage.sales import dated_sales
from patronage.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_dataframe,
    sample_dir,
    to_pandas,
)

PERSON_ID = "customer_unique_id"


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def age_in_days(timestamps: pd.Series) -> pd.Series:
    days = timestamps.to_numpy().astype("datetime64[D]").astype(int)
    return pd.Series(days.max() - days, timestamps.index)


def test_clusters_have_lower_inertia_than_rfm_segments(spark, data_dir, tmp_path):
    buyers = to_pandas(queries.rfm_clusters(spark, data_dir, output_dir=str(tmp_path)))
    log_features = np.log1p(
        buyers[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(buyers.cluster_id).mean()
    nearest_cluster = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_cluster == buyers.cluster_id).mean() >= 0.95
    assert compute_inertia(buyers.cluster_id) < compute_inertia(buyers.rfm_segment)
    assert [
        len(pd.read_parquet(tmp_path / name))
        for name in ("cluster_scaling", "cluster_centers")
    ] == [3, 5]


def test_churn_risk_is_calibrated_and_outperforms_recency_baseline(spark, data_dir):
    predictions = to_pandas(queries.churn_risk(spark, data_dir))
    baseline_auc = area_under_curve(predictions.recency_days, predictions.churned)
    assert (
        area_under_curve(predictions.churn_probability, predictions.churned)
        > baseline_auc
    )
    assert predictions.churn_probability.mean() == pytest.approx(
        predictions.churned.mean(), abs=0.05
    )


def test_churn_risk_scores_all_customers_with_orders_before_cutoff(spark, awkward_dir):
    orders = run_reference_sql("person_orders", awkward_dir)
    order_ages_by_person = age_in_days(orders.purchased_at).groupby(orders[PERSON_ID])
    expected = [
        (
            person_id,
            (ages >= 180).sum().item(),
            ages[ages >= 180].min().item() - 179,
            ages.min().item() >= 180,
        )
        for person_id, ages in order_ages_by_person
        if ages.max() >= 180
    ]
    rows = queries.churn_risk(spark, awkward_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.churn_probability <= 1 for row in rows)


def make_shops_with_and_without_orders(spark, start_date, end_date):
    """Return the sample shop and a copy without the orders placed in the given date range (inclusive)."""
    shop = Shop.from_raw(spark, sample_dir("sf0.01"))
    is_in_range = (
        F.col("order_purchase_timestamp").cast("date").between(start_date, end_date)
    )
    return shop, shop.replacing(orders=shop.orders.where(~is_in_range.eqNullSafe(True)))


@pytest.mark.parametrize(
    ("model", "outcome", "prediction"),
    [
        (behavior.churn_risk, "churned", "churn_probability"),
        (behavior.predicted_value, "actual_spend", "predicted_spend"),
        (propensity.second_order_propensity, "returned", "return_probability"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, tmp_path, model, outcome, prediction
):
    shops = make_shops_with_and_without_orders(spark, "2024-10-05", "2024-12-20")
    full_result, filtered_result = (
        to_pandas(model(shop, str(tmp_path))).set_index(PERSON_ID) for shop in shops
    )
    assert filtered_result[outcome].sum() != full_result[outcome].sum()
    assert filtered_result[prediction].to_dict() == pytest.approx(
        full_result[prediction].to_dict()
    )


def test_holdout_data_does_not_leak_into_recommendations(spark):
    shops = make_shops_with_and_without_orders(spark, "2024-10-05", "2024-12-20")
    histories = (
        recommendations.get_purchase_history(shop, held_out_days=90) for shop in shops
    )
    assert_same_rows(*map(recommendations.suggest, histories))


def test_predicted_value_outperforms_past_spend_baseline(spark, data_dir):
    predictions = to_pandas(
        queries.predicted_customer_value(spark, data_dir)
    ).sort_values(PERSON_ID)

    def sum_top_quintile_spend(column):
        return predictions.nlargest(len(predictions) // 5, column).actual_spend.sum()

    assert sum_top_quintile_spend("predicted_spend") > sum_top_quintile_spend(
        "past_spend"
    )
    assert predictions.predicted_spend.sum() == pytest.approx(
        predictions.actual_spend.sum(), rel=0.3
    )


def test_outlier_order_does_not_inflate_predicted_value(spark, tmp_path):
    shop = Shop.from_raw(spark, sample_dir("sf0.01"))
    order_id = (
        dated_sales(shop)
        .where("date(purchased_at) = '2024-06-20'")
        .agg(F.min("order_id"))
        .first()[0]
    )
    price = F.when(F.col("order_id") == order_id, 1e9).otherwise(F.col("price"))
    outlier_shop = shop.replacing(
        order_items=shop.order_items.withColumn("price", price)
    )
    predictions = to_pandas(behavior.predicted_value(outlier_shop, str(tmp_path)))
    assert predictions.past_spend.max() > 1e9
    assert predictions.predicted_spend.sum() == pytest.approx(
        predictions.actual_spend.sum(), rel=0.3
    )


def test_predicted_value_splits_spend_at_cutoff_on_edge_cases(spark, awkward_dir):
    lines = run_reference_sql("order_lines", awkward_dir).dropna(
        subset=[PERSON_ID, "purchased_at"]
    )
    lines["is_past"] = age_in_days(lines.purchased_at) >= 180
    expected = [
        (
            person_id,
            round(group.line_value[group.is_past].sum(), 2),
            round(group.line_value[~group.is_past].sum(), 2),
        )
        for person_id, group in lines.groupby(PERSON_ID)
        if group.is_past.any()
    ]
    rows = queries.predicted_customer_value(spark, awkward_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.predicted_spend < float("inf") for row in rows)


def test_second_order_propensity_is_calibrated_and_outperforms_chance(spark, data_dir):
    predictions = to_pandas(queries.second_order_propensity(spark, data_dir))
    assert (
        area_under_curve(predictions.return_probability, predictions.returned) >= 0.55
    )
    assert predictions.return_probability.mean() == pytest.approx(
        predictions.returned.mean(), abs=0.05
    )


def test_propensity_scores_all_recently_acquired_customers(spark, awkward_dir):
    orders = run_reference_sql("person_orders", awkward_dir)
    first_orders = orders[
        (orders.order_number == 1) & age_in_days(orders.purchased_at).between(90, 269)
    ]
    repeat_buyers = set(
        orders[(orders.order_number == 2) & (orders.days_since_previous <= 90)][
            PERSON_ID
        ]
    )
    expected = [
        (person_id, order_id, person_id in repeat_buyers)
        for person_id, order_id in zip(first_orders[PERSON_ID], first_orders.order_id)
    ]
    rows = queries.second_order_propensity(spark, awkward_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.return_probability <= 1 for row in rows)


def test_models_score_newest_customers_when_backtest_is_disabled(
    spark, awkward_dir, tmp_path
):
    shop = Shop.from_raw(spark, awkward_dir)
    orders = run_reference_sql("person_orders", awkward_dir)
    churn_scores, value_scores, propensity_scores = (
        to_pandas(model(shop, str(tmp_path), backtest=False))
        for model in (
            behavior.churn_risk,
            behavior.predicted_value,
            propensity.second_order_propensity,
        )
    )
    lines = run_reference_sql("order_lines", awkward_dir).dropna(
        subset=[PERSON_ID, "purchased_at"]
    )
    new_customers = orders[
        (orders.order_number == 1) & (age_in_days(orders.purchased_at) < 180)
    ]
    assert (
        set(churn_scores[PERSON_ID]) == set(orders[PERSON_ID])
        and churn_scores.churned.isna().all()
    )
    assert (
        set(value_scores[PERSON_ID]) == set(lines[PERSON_ID])
        and value_scores.actual_spend.isna().all()
    )
    assert set(propensity_scores[PERSON_ID]) == set(new_customers[PERSON_ID])


def build_recommendation_eval_data(spark, data_dir):
    """Validate and yield each customer's recommendations, with their unpurchased best sellers and holdout purchases."""
    lines = run_reference_sql("order_lines", data_dir).dropna(
        subset=[PERSON_ID, "purchased_at"]
    )
    lines = lines[
        lines.product_id.isin(run_reference_sql("clean_products", data_dir).product_id)
    ]
    is_history = age_in_days(lines.purchased_at) >= 90
    purchased, holdout = (
        lines[mask].groupby(PERSON_ID).product_id.agg(set).to_dict()
        for mask in (is_history, ~is_history)
    )
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_person = {person_id: [] for person_id in purchased}
    for person_id, *rec in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        recs_by_person[person_id].append(rec)
    for person_id, recs in recs_by_person.items():
        baseline = set(
            islice(
                (
                    product
                    for product in best_sellers
                    if product not in purchased[person_id]
                ),
                10,
            )
        )
        ranks, products, scores = zip(*recs) if recs else ((), (), ())
        assert list(ranks) == list(range(1, len(baseline) + 1)) and list(
            scores
        ) == sorted(scores, reverse=True)
        assert len(
            {product for product in products if product in buyer_counts}
            - purchased[person_id]
        ) == len(baseline)
        yield set(products), baseline, holdout.get(person_id, set())


def test_recommendations_outperform_best_seller_baseline(spark, data_dir):
    eval_data = list(build_recommendation_eval_data(spark, data_dir))
    assert sum(len(recs & holdout) for recs, _, holdout in eval_data) > sum(
        len(baseline & holdout) for _, baseline, holdout in eval_data
    )


def test_recommendations_are_complete_when_few_unpurchased_products_remain(
    spark, awkward_dir
):
    assert (
        min(
            len(recs)
            for recs, _, _ in build_recommendation_eval_data(spark, awkward_dir)
        )
        < 10
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(0)
    category_map = {f"p{i:03}": "abc"[i % 7 % 3] for i in range(150)}
    popularity = [1 / rank for rank in range(1, len(category_map) + 1)]
    sample_sizes = [1, 2, 5] * 20 + [100, 400, 5000]
    purchased = {
        f"u{i}": set(rng.choices(list(category_map), popularity, k=size))
        for i, size in enumerate(sample_sizes)
    }
    rows = [
        (person_id, product, category_map[product])
        for person_id in purchased
        for product in purchased[person_id]
    ]
    buyer_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[2] for row in rows)

    def score(person_id, product):
        same_category_count = sum(
            category_map[other] == category_map[product]
            for other in purchased[person_id]
        )
        return (
            buyer_counts[product]
            * (
                same_category_count / category_counts[category_map[product]]
                + 4 / len(rows)
            )
            / (len(purchased[person_id]) + 4)
        )

    expected = []
    for person_id in purchased:
        ranked = sorted(
            (-score(person_id, product), product)
            for product in buyer_counts.keys() - purchased[person_id]
        )
        expected += [
            (person_id, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(ranked[:10], 1)
        ]
    history_df = make_dataframe(
        spark,
        f"{PERSON_ID} string, product_id string, product_category_name string",
        rows,
    )
    assert_same_rows(recommendations.suggest(history_df), expected)


def test_category_imputation_outperforms_majority_class_baseline(spark, data_dir):
    predictions = to_pandas(queries.category_imputation(spark, data_dir))
    labeled = predictions.dropna(subset="known_category")
    baseline_accuracy = labeled.known_category.value_counts(normalize=True).max()
    assert (
        labeled.predicted_category == labeled.known_category
    ).mean() >= baseline_accuracy + 0.2


def test_category_imputation_covers_edge_cases_without_label_leakage(
    spark, awkward_dir
):
    category_col = F.when(F.col("product_id") == "p9", "one of a kind").otherwise(
        F.col("product_category_name")
    )
    products_df = Shop.from_raw(spark, awkward_dir).products.withColumn(
        "product_category_name", category_col
    )
    predictions = to_pandas(categories.impute_categories(products_df)).set_index(
        "product_id", verify_integrity=True
    )
    assert set(predictions.predicted_category) <= set(
        predictions.known_category.dropna()
    )
    assert (
        predictions.predicted_category["p9"]
        != predictions.known_category["p9"]
        == "one of a kind"
    )


def test_retention_forecast_is_within_tolerance_on_holdout_months(spark, data_dir):
    forecast = to_pandas(queries.retention_forecast(spark, data_dir))
    holdout = forecast.dropna(subset="actual_customers")
    assert len(forecast) == 4 * len(holdout) == 12 * forecast.cohort_month.nunique()
    assert (
        holdout.predicted_customers - holdout.actual_customers
    ).abs().sum() <= 0.25 * holdout.actual_customers.sum()


def test_retention_forecast_is_bounded_by_cohort_size_on_edge_cases(spark, awkward_dir):
    rows = queries.retention_forecast(spark, awkward_dir).collect()
    assert rows and all(
        0 <= row.predicted_customers <= row.total_customers for row in rows
    )


def test_uplift_recovers_simulated_treatment_effect(spark, tmp_path):
    # Simulate a campaign that lifts conversion by 20 percentage points for one-time buyers and 0 for repeat buyers.
    people_df = spark.range(20_000, numPartitions=4).selectExpr(
        f"string(id) AS {PERSON_ID}",
        "30 + id % 7 AS recency_days",
        "if(id < 10000, 1, 5) AS frequency",
        "1000 + id % 11 AS cents",
        "if(rand(1) < 0.5, 'contact', 'control') AS campaign_group",
    )
    converted = F.rand(20) < F.expr(
        "if(campaign_group = 'contact' AND frequency = 1, 0.3, 0.1)"
    )
    effects = to_pandas(
        uplift.estimate_uplift(
            people_df.withColumn("converted", converted), str(tmp_path)
        )
    )
    is_repeat_buyer = effects[PERSON_ID].astype(int) >= 10_000
    assert list(effects.uplift.groupby(is_repeat_buyer).mean()) == pytest.approx(
        [0.2, 0.0], abs=0.03
    )


def test_fit_converges_with_rare_categories_in_large_dataset(
    spark, tmp_path, monkeypatch
):
    # Scale down the rare rows' weights and the penalty to simulate two million rows where each rare category occurs once.
    scale_factor = 1000
    original_union_all = linear.union_all
    weight = F.expr(f"if(category LIKE 'rare%', weight / {scale_factor}, weight)")
    monkeypatch.setattr(
        linear,
        "union_all",
        lambda dfs: original_union_all(dfs).withColumn("weight", weight),
    )
    monkeypatch.setattr(linear, "_PENALTY", linear._PENALTY / scale_factor)
    train_df = spark.range(2000, numPartitions=1).selectExpr(
        "pmod(hash(id), 4) = 0 AS returned",
        "8 + id % 11 / 10 AS price",
        "if(id < 60, concat('rare', id), string(id % 23)) AS category",
        "string(id % 7) AS state",
    )
    model = linear.fit_and_save(
        train_df,
        f"{tmp_path}/model",
        label="returned",
        numbers=["price"],
        texts=["category", "state"],
        max_passes=12,
    )
    features = np.array(
        [
            vector.toArray()
            for (vector,) in model.transform(train_df).select("features").collect()
        ]
    )
    assert features.std(axis=0).min() > 0
