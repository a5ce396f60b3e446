"""Tests for fitted models, checking holdout accuracy and optimality conditions."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemetrics.models.categories import suggest_categories
from lakemetrics.models.logistic import fit_logistic
from lakemetrics.models.repeat import predict_repeat_purchases
from lakemetrics.models.segments import customer_segments
from lakemetrics.models.sentiment import review_sentiment_effects
from lakemetrics.queries import QUERIES
from lakemetrics.schemas import PURCHASES, REVIEWS
from lakemetrics.sources import datasets
from tests.builders import MAY_23, make_df
from tests.compare import assert_matches_sql, collect_sorted_rows, run_duckdb

CUTOFF = date(2021, 6, 26)

CUSTOMERS_SQL = """
    WITH buyers AS (
        SELECT customerid, count(DISTINCT insert_date)::INT AS active_days,
               coalesce(sum(quantity * unitprice), 0)::DECIMAL(38, 3) AS spend,
               count(*) FILTER (quantity < 0) / count(*) AS return_share
        FROM user_purchase WHERE customerid IS NOT NULL GROUP BY ALL
    ), reviews AS (
        SELECT try_cast(cid AS BIGINT) AS customerid, positive_review
        FROM classified_movie_review WHERE regexp_full_match(cid, ' *[0-9]{1,18} *')
    )
"""


def test_category_model_handles_zero_negative_and_extreme_amounts(spark):
    amounts = {
        "0": "ZERO",
        "-50": "OVERPAID",
        "50": "USUAL",
        "1e15": "HUGE",
        "1e-9": "TINY",
    }
    amounts |= {"n/a": "UNREADABLE", "NaN": "UNREADABLE"}
    rows = [
        (str(n), label, amount) for amount, label in amounts.items() for n in range(10)
    ]
    columns = ("loan_id", "loan_category", "amount", "term_months", "interest_rate")
    extract = make_df(spark, ", ".join(f"{name} string" for name in columns), rows)
    predictions = collect_sorted_rows(suggest_categories(extract).predictions)
    assert all(
        label in (predicted, "UNREADABLE") for _, label, predicted, _ in predictions
    )


def test_predicts_category_for_all_unlabelled_and_holdout_records(spark, data_dir):
    predictions = QUERIES["missing_category_prediction"](spark, data_dir)
    sql = """SELECT loan_id, nullif(upper(trim(loan_category, ' ')), '') AS known_category
             FROM loan_extract WHERE loan_id LIKE '%0' OR known_category IS NULL"""
    assert_matches_sql(predictions.select("loan_id", "known_category"), sql, data_dir)
    assert all(
        category and 0 < confidence < 1
        for *_, category, confidence in collect_sorted_rows(predictions)
    )


def test_category_predictions_are_accurate_without_label_leakage(spark, sample_dir):
    extract = datasets.loan_extract(spark, sample_dir)
    baseline = suggest_categories(extract)
    is_correct = [
        label == predicted
        for _, label, predicted, _ in collect_sorted_rows(baseline.predictions)
        if label
    ]
    assert baseline.held_out_accuracy == pytest.approx(np.mean(is_correct))
    assert baseline.held_out_accuracy > 0.75

    masked_label = F.when(F.col("loan_id").endswith("0"), "SECRET").otherwise(
        F.col("loan_category")
    )
    masked = suggest_categories(
        extract.withColumn("loan_category", masked_label).repartition(3)
    )
    predictions = [
        collect_sorted_rows(run.predictions.drop("known_category"))
        for run in (baseline, masked)
    ]
    assert predictions[0] == predictions[1]


def test_category_predictions_are_null_without_training_data(spark, awkward_dir):
    extract = datasets.loan_extract(spark, awkward_dir).withColumn(
        "loan_id", F.lit("10")
    )
    result = suggest_categories(extract)
    assert result.held_out_accuracy is None
    assert [row[2:] for row in collect_sorted_rows(result.predictions)] == [
        (None, None)
    ] * extract.count()


def test_every_buyer_has_a_profile_and_a_segment(spark, data_dir):
    segments = QUERIES["customer_segments"](spark, data_dir)
    profiles_sql = """
        SELECT customerid, active_days, spend,
               (count(*) FILTER (positive_review) + 1) / (count(reviews.customerid) + 2)
                   AS sentiment
        FROM buyers LEFT JOIN reviews USING (customerid) GROUP BY ALL"""
    assert_matches_sql(segments.drop("segment"), CUSTOMERS_SQL + profiles_sql, data_dir)
    assert {row[-1] for row in collect_sorted_rows(segments)} <= set(range(5))


def test_segments_have_low_inertia_and_are_ordered_by_activity(spark, sample_dir):
    rows = np.array(
        collect_sorted_rows(QUERIES["customer_segments"](spark, sample_dir)),
        dtype=float,
    )
    _, active_days, spend, sentiment, segment = rows.T
    features = np.column_stack(
        [np.log1p(active_days), np.log1p(spend.clip(0)), sentiment]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )

    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segment).mean() >= 0.98
    assert ((features - centroids[segment.astype(int)]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()
    assert (np.diff(centroids[:, 0]) > 0).all()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_assigns_one_segment_per_profile_with_few_distinct_profiles(spark, kinds):
    defaults = {"unitprice": Decimal("0.1"), "insert_date": MAY_23}
    purchase_rows = [
        {"customerid": n, "quantity": 1 + n % kinds, **defaults} for n in range(7)
    ]
    segments = customer_segments(
        make_df(spark, PURCHASES, purchase_rows), make_df(spark, REVIEWS, [])
    )
    assert collect_sorted_rows(segments.select("customerid", "segment")) == [
        (n, n % kinds) for n in range(7)
    ]


def test_spend_outlier_does_not_collapse_segments(spark):
    defaults = {"quantity": 10, "insert_date": MAY_23}
    purchase_rows = [
        {"customerid": n, "unitprice": 10 + Decimal(n) / 1000, **defaults}
        for n in range(200)
    ]
    purchase_rows.append({"customerid": 200, "unitprice": Decimal(99990), **defaults})
    segments = customer_segments(
        make_df(spark, PURCHASES, purchase_rows), make_df(spark, REVIEWS, [])
    )
    assert {row[-1] for row in collect_sorted_rows(segments)} == set(range(5))


def test_scores_every_customer_with_a_purchase_by_the_cutoff(spark, data_dir):
    predictions = QUERIES["repeat_purchase_prediction"](spark, data_dir)
    sql = """
        SELECT customerid,
               bool_or(insert_date BETWEEN '2021-06-27' AND '2021-07-03') AS bought_again
        FROM user_purchase WHERE customerid IS NOT NULL AND quantity > 0
        GROUP BY ALL HAVING min(insert_date) <= '2021-06-26'"""
    assert_matches_sql(predictions.drop("probability"), sql, data_dir)
    assert all(
        0 <= probability <= 1 for _, probability, _ in collect_sorted_rows(predictions)
    )


def test_predicts_repeat_purchases_without_temporal_leakage(spark, sample_dir):
    purchases = datasets.purchases(spark, sample_dir)
    reviews = datasets.reviews(spark, sample_dir)
    forecast = predict_repeat_purchases(purchases, reviews, CUTOFF)
    _, probability, labels = np.array(collect_sorted_rows(forecast.predictions)).T
    concordance = np.sign(probability[labels == 1][:, None] - probability[labels == 0])
    assert forecast.area_under_roc == pytest.approx((concordance.mean() + 1) / 2)
    assert forecast.area_under_roc > 0.7

    cutoff_filter = F.trim(F.col("insert_date").cast("string")) <= str(CUTOFF)
    cutoff_forecast = predict_repeat_purchases(
        purchases.filter(cutoff_filter), reviews.filter(cutoff_filter), CUTOFF
    )
    assert cutoff_forecast.area_under_roc is None
    scores = [
        collect_sorted_rows(run.predictions.drop("bought_again"))
        for run in (forecast, cutoff_forecast)
    ]
    assert scores[0] == scores[1]


def gradient(features, labels, weights, l2_penalty):
    design_matrix = np.column_stack([np.ones(len(features)), features])
    errors = (1 + np.tanh(design_matrix @ weights / 2)) / 2 - labels
    return (
        design_matrix.T @ errors / len(design_matrix)
        + 2 * l2_penalty * np.r_[0, weights[1:]]
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_sentiment_effects_minimise_the_penalised_loss(spark, data_dir):
    sql = """SELECT ln(1 + greatest(spend, 0)), return_share, positive_review
             FROM reviews JOIN buyers USING (customerid) WHERE positive_review IS NOT NULL"""
    examples = np.array(collect_sorted_rows(run_duckdb(CUSTOMERS_SQL + sql, data_dir)))
    terms, weights, counts = zip(
        *collect_sorted_rows(QUERIES["review_sentiment_effects"](spark, data_dir))
    )
    assert terms == ("intercept", "log_spend", "return_share") and set(counts) == {
        len(examples)
    }
    loss_gradient = gradient(
        examples[:, :2], examples[:, 2], np.array(weights), 0.00005
    )
    assert np.abs(loss_gradient).max() < 1e-10


def test_sentiment_effects_are_empty_for_single_class_labels(spark, awkward_dir):
    positive_reviews = datasets.reviews(spark, awkward_dir).filter("positive_review")
    assert (
        collect_sorted_rows(
            review_sentiment_effects(
                datasets.purchases(spark, awkward_dir), positive_reviews
            )
        )
        == []
    )


def test_logistic_fit_converges_on_separable_data_with_a_constant_feature(spark):
    rows = [(x, 3.0, 1, int(x > 4)) for x in (0.0, 1.0, 4.0, 4.5, 30.0, 900.0)]
    train_df = make_df(spark, "x double, same double, trials int, successes int", rows)
    model = fit_logistic(train_df, ["x", "same"], 0.00005)
    weights = np.array([model.intercept, *model.coefficients.values()])
    examples = np.array(rows)
    assert (
        np.abs(gradient(examples[:, :2], examples[:, 3], weights, 0.00005)).max() < 1e-9
    )
