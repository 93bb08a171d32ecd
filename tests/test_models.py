"""Tests for fitted models against brute-force results, known effects and held-out data."""

import math
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from dayzero import Study, Tables
from dayzero.definitions import load_sql_definitions
from dayzero.models.discount_response import discount_response
from dayzero.models.forecast import baseline_forecast, forecast_units
from dayzero.models.propensity import build_buyer_examples, return_propensity, score
from dayzero.models.seasonal import seasonal_baseline_fit
from dayzero.settings import DEFAULT_SETTINGS
from dayzero.sources.stored_table import StoredTable
from tests.compare import (
    assert_row,
    assert_same_rows,
    column_by_key,
    rows_by_key,
    get_single_row,
    run_sql,
)
from tests.tables import CAMPAIGN, day, line, order, sku_row

DEFINITIONS = load_sql_definitions()


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(DEFINITIONS[name], data_dir).to_pandas(integer_object_nulls=True)


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


def test_discount_response_controls_for_product_fixed_effects(spark, given):
    # Ten percentage points of discount double the units sold for both products, but the
    # higher-volume product always has the lower discount.
    observations = [(1, 0, 400), (1, 1, 800), (2, 3, 2), (2, 4, 4), (2, 5, 8)]
    lines = [
        line(
            on=discount,
            product_id=product,
            category="Soda",
            disc_makers=discount,
            units=units,
        )
        for product, discount, units in observations
    ]
    lines += [line(on=offset, category="Flat", units=offset) for offset in (1, 2)]
    fits = rows_by_key(discount_response(spark, given(order_lines=lines)), "category")
    assert fits["Soda"]["slope"] == pytest.approx(10 * math.log(2))
    assert fits["Soda"]["uplift_10pt_pct"] == pytest.approx(100)
    assert fits["Flat"]["slope"] is None


def test_seasonal_fit_matches_dense_matrix_fit(spark, data_dir):
    sales_pdf = table("sales", data_dir)
    campaigns_pdf = table("campaigns", data_dir)
    counts = pd.crosstab(sales_pdf.product_id, sales_pdf.created_date)
    fit_mask = pd.DataFrame(1.0, counts.index, counts.columns)
    for campaign in campaigns_pdf.itertuples():
        promo_week = [campaign.t + timedelta(days=offset) for offset in range(7)]
        fit_mask.loc[
            counts.index.isin(campaign.product_ids), counts.columns.isin(promo_week)
        ] = 0
    product_totals = (counts * fit_mask).sum(axis=1)
    day_totals = (counts * fit_mask).sum(axis=0)
    day_factors = pd.Series(1.0, counts.columns)
    for _ in range(300):
        product_factors = (product_totals / (fit_mask @ day_factors)).fillna(0)
        day_factors = (day_totals / (product_factors @ fit_mask)).fillna(0)

    fits = rows_by_key(seasonal_baseline_fit(spark, data_dir), "campaign_id")
    assert len(fits) == len(campaigns_pdf)
    for campaign in campaigns_pdf.itertuples():
        is_promoted = counts.index.isin(campaign.product_ids)
        expected = product_factors[is_promoted].sum() * day_factors.get(campaign.t, 0)
        promo_lines = (
            counts.loc[is_promoted, counts.columns == campaign.t].to_numpy().sum()
        )
        assert list(fits[campaign.campaign_id].values())[1:] == [
            promo_lines,
            pytest.approx(expected, rel=1e-8),
            pytest.approx(promo_lines / expected, rel=1e-8) if expected else None,
        ]


@pytest.mark.parametrize("max_lookup_rows", [100, 1], ids=["short list", "long list"])
def test_seasonal_fit_adjusts_multiplier_for_day_effect(spark, given, max_lookup_rows):
    lines = [
        line(on=offset, product_id=p) for offset in range(-30, 9) for p in (1, 1, 2, 3)
    ]
    lines += [line(product_id=p) for p in [2, 3] * 2 + [1] * 28]
    data = given(campaign_skus=[sku_row(1), sku_row(77)], order_lines=lines)
    fit_df = seasonal_baseline_fit(
        spark, data, replace(DEFAULT_SETTINGS, max_lookup_rows=max_lookup_rows)
    )
    assert_row(fit_df, promo_lines=30, expected_lines=6, adjusted_multiplier=5)


def test_seasonal_fit_converges_on_weakly_connected_days(spark, given):
    large_count = 50_000
    counts = [(-1, 1, large_count), (0, 1, 1), (-1, 2, 1), (0, 2, large_count)]
    lines = [
        line(None, offset, product, units=count) for offset, product, count in counts
    ]
    tables = Tables(spark, given(campaign_skus=[sku_row()], order_lines=lines))
    exploded_df = tables["order_lines"].selectExpr(
        "*", "explode(sequence(1, units)) AS copy"
    )
    fit_df = seasonal_baseline_fit.of(Study(tables.replacing(order_lines=exploded_df)))
    assert get_single_row(fit_df)["expected_lines"] == pytest.approx(
        large_count**2, rel=1e-8
    )


def test_seasonal_fit_is_null_only_without_finite_solution(spark, given):
    # Product 2 has no sales on product 1's only baseline day.
    sales = [(-1, 1), (-1, 1), (0, 1), (0, 2), (0, 2), (3, 2), (0, 3)]
    skus = [sku_row(1), sku_row(3, "Tied", on=3)]
    data = given(campaign_skus=skus, order_lines=[line(None, *sale) for sale in sales])
    expected_lines = column_by_key(seasonal_baseline_fit(spark, data), "expected_lines")
    assert expected_lines == {CAMPAIGN: None, f"Tied_{day(3)}": pytest.approx(0.5)}


def test_seasonal_fit_predicts_zero_without_sales(spark, given):
    fit_df = seasonal_baseline_fit(spark, given(campaign_skus=[sku_row()]))
    assert_row(fit_df, promo_lines=0, expected_lines=0, adjusted_multiplier=None)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_flat_mean_on_held_out_days(spark, samples, out, scale):
    data = str(samples / scale)
    forecast_pdf = baseline_forecast(spark, data, out).toPandas()
    assert len(forecast_pdf) == 38 * len(table("campaigns", data))
    assert (
        np.isfinite(forecast_pdf.expected_units).all()
        and (forecast_pdf.expected_units >= 0).all()
    )

    timeline_pdf = table("daily_timeline", data)
    flat_mean = (
        timeline_pdf[timeline_pdf.day_index.between(-28, -8)]
        .groupby("campaign_id")
        .units.sum()
        / 21
    )
    holdout_pdf = forecast_pdf[forecast_pdf.day_index < 0].merge(
        timeline_pdf, "left", ["campaign_id", "day_index"]
    )
    assert (holdout_pdf.actual_units == holdout_pdf.units.fillna(0)).all()
    model_error = (holdout_pdf.actual_units - holdout_pdf.expected_units).abs().sum()
    flat_error = (
        (holdout_pdf.actual_units - holdout_pdf.campaign_id.map(flat_mean).fillna(0))
        .abs()
        .sum()
    )
    assert model_error < flat_error
    report_df = StoredTable.latest(spark, f"{out}/test_errors")
    assert_row(report_df, model_error=model_error, flat_error=flat_error)


def test_forecast_ignores_sales_from_holdout_week_onward(spark, sample_dir):
    study = Study.open(spark, sample_dir)
    promo_day = study.campaigns.promo_days[len(study.campaigns.promo_days) // 2]
    history_df = study.tables["order_lines"].where(
        f"created_date < DATE'{promo_day}' - 7"
    )
    truncated_study = Study(study.tables.replacing(order_lines=history_df))
    forecasts = (
        forecast_units(s)
        .where(f"endswith(campaign_id, '{promo_day}')")
        .drop("actual_units")
        for s in (study, truncated_study)
    )
    assert_same_rows(*forecasts)


def test_forecast_learns_weekly_seasonality_and_excludes_campaign_sales(spark, given):
    lines = [
        line(on=offset, units=30 if offset % 7 == 0 else 10)
        for offset in range(-190, 3)
    ]
    data = given(campaign_skus=[sku_row()], order_lines=lines + [line(units=500)])
    forecast_df = baseline_forecast(
        spark, data, settings=replace(DEFAULT_SETTINGS, as_of=day(3))
    )
    rows_by_day = rows_by_key(forecast_df, "day_index")
    assert [rows_by_day[i]["expected_units"] for i in (0, 1, 28)] == pytest.approx(
        [30, 10, 30], rel=0.1
    )
    assert [rows_by_day[i]["actual_units"] for i in (0, 3, 4)] == [530, 0, None]


def test_forecast_is_finite_on_edge_case_data(spark, hostile_dir):
    predictions = baseline_forecast(spark, hostile_dir).toPandas().expected_units
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_propensity_holdout_auc_is_at_least_order_count_baseline(spark, samples, out):
    data = str(samples / "sf0.1")
    result_df = return_propensity(spark, data, out)
    reference_table = run_sql(
        f"""
        SELECT campaign_id, user_id,
               count(*) FILTER (is_channel AND order_day BETWEEN t - 120 AND t - 1) AS earlier,
               if(t + 30 <= DATE '2026-06-30',
                  bool_or(is_channel AND order_day BETWEEN t + 1 AND t + 30), NULL) AS came_back
        FROM ({DEFINITIONS["buyers"]}) JOIN ({DEFINITIONS["market_orders"]}) USING (user_id)
        WHERE t >= DATE '2026-04-01'
        GROUP BY campaign_id, user_id, t
        """,
        data,
    )
    labels_df = result_df.selectExpr("campaign_id", "user_id", "returned AS came_back")
    assert_same_rows(labels_df, reference_table.drop_columns("earlier"))

    labelled_pdf = result_df.toPandas().merge(reference_table.to_pandas()).dropna()
    labels = labelled_pdf.returned.astype(bool)
    auc = roc_area(labelled_pdf.score, labels)
    assert auc >= roc_area(labelled_pdf.earlier, labels)
    assert abs(labelled_pdf.score.mean() - labels.mean()) < 0.05
    report = get_single_row(StoredTable.latest(spark, f"{out}/quality"))
    assert (report["labelled"], report["roc_area"]) == (
        len(labelled_pdf),
        pytest.approx(auc, abs=0.002),
    )
    assert report["converged"] and report["iterations"] > 0

    saved_model = LogisticRegressionModel.load(f"{out}/models/00000001")
    holdout_df = build_buyer_examples(Study.open(spark, data)).where(
        "promo_date >= DATE'2026-04-01'"
    )
    assert_same_rows(score(saved_model, holdout_df), result_df)


def test_post_promo_orders_do_not_leak_into_features(spark, given):
    history = [order(None, user, offset) for user in (1, 2) for offset in (-200, -3)]
    data = given(
        campaign_skus=[sku_row()],
        order_lines=[line(1), line(2)],
        app_orders=[order(1, 1), order(2, 2), order(None, 2, 1), *history],
    )
    examples_df = build_buyer_examples(Study.open(spark, data))
    assert column_by_key(examples_df, "returned", by="user_id") == {1: False, 2: True}
    assert_row(examples_df.drop("user_id", "returned").distinct(), campaign_id=CAMPAIGN)


@pytest.mark.parametrize(
    "training_days", [[], [-40], [-40, -39]], ids=["none", "gone", "back"]
)
def test_empty_or_single_class_training_set_gives_constant_scores(
    spark, given, training_days
):
    training_orders = [
        order(100 * user - offset, user, offset)
        for user in (1, 2)
        for offset in training_days
    ]
    data = given(
        campaign_skus=[sku_row(on=-40), sku_row(on=40)],
        order_lines=[line(140, -40), line(240, -40), line(3, 40), line(4, 40)],
        app_orders=[
            *training_orders,
            order(None, 1, -45),
            order(3, 3, 40),
            order(4, 4, 40),
        ]
        + [order(None, 4, 39)],
    )
    scores = column_by_key(return_propensity(spark, data), "score", by="user_id")
    assert 0 < scores[3] == scores[4] < 1
