"""Evaluate each model against a simple baseline on held-out carts and check for data leakage."""

import datetime as dt
import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from cartlake.functions.dates import date_to_epoch
from cartlake.plans.models import recommendations
from cartlake.plans.models.forecast import FORECAST_START, daily_cart_forecast
from cartlake.plans.models.linear import (
    DELIVERY_CUTOFF,
    PAYMENT_CUTOFF,
    delivery_time_model,
    payment_propensity_model,
)
from cartlake.plans.models.recommendations import (
    RECOMMENDATION_CUTOFF,
    article_recommendations,
    recommend,
)
from cartlake.plans.models.segments import RFM_COLUMNS, client_segments
from cartlake.plans.models.uplift import campaign_uplift
from cartlake.sources.catalog import CAMPAIGNS, CARTS, CLIENTS, PAYMENT_STATES
from tests.awkward_shop import generate_edge_case_tables
from tests.support import make_df, query, sample_dir, collect_sorted, write_shop

PURCHASES_SCHEMA = "client bigint, article bigint"


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_dir("sf0.1")


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    ranks = pd.Series(scores).rank()
    is_positive = np.array(labels)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_payment_model_beats_paid_rate_by_method_baseline(spark, data_dir):
    cutoff = date_to_epoch(PAYMENT_CUTOFF)
    baseline_sql = f"""
        WITH past AS (FROM carts WHERE fecha_unix > 0 AND fecha_unix < {cutoff})
        SELECT id, paid, coalesce(share, (SELECT avg(paid::INT) FROM past)) FROM carts c
        LEFT JOIN (SELECT id_fpago AS method, avg(paid::INT) AS share FROM past GROUP BY ALL)
            ON method IS NOT DISTINCT FROM id_fpago
        WHERE fecha_unix >= {cutoff} ORDER BY id"""
    ids, paid, paid_rates = zip(*query(data_dir, baseline_sql))
    scored_ids, labels, probabilities = zip(
        *collect_sorted(payment_propensity_model(spark, data_dir))
    )
    assert (scored_ids, labels) == (ids, paid)
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert area_under_roc(paid, probabilities) > area_under_roc(paid, paid_rates) + 0.02


def test_delivery_model_beats_median_baseline(spark, data_dir):
    cutoff = date_to_epoch(DELIVERY_CUTOFF)
    baseline_sql = f"""
        WITH used AS (
            SELECT *, (fecha_entrega - fecha_unix) / 86400 AS took FROM carts
            WHERE fecha_unix > 0 AND fecha_entrega >= fecha_unix)
        SELECT id, took, (SELECT median(took) FROM used WHERE fecha_entrega < {cutoff})
        FROM used WHERE fecha_unix >= {cutoff} ORDER BY id"""
    ids, days, medians = np.array(query(data_dir, baseline_sql)).T
    scored_ids, actual, predicted = np.array(
        collect_sorted(delivery_time_model(spark, data_dir))
    ).T
    assert np.array_equal(scored_ids, ids) and np.allclose(actual, days)
    assert predicted.min() >= 0
    assert np.abs(predicted - days).mean() <= 0.85 * np.abs(medians - days).mean()


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    daily_counts_sql = """
        SELECT rubro, order_date, count(*) FROM carts
        LEFT JOIN (SELECT DISTINCT id, rubro FROM articulos) a ON a.id = id_articulo_ppal
        WHERE fecha_unix > 0 GROUP BY ALL"""
    counts = {
        (category, day): n for category, day, n in query(data_dir, daily_counts_sql)
    }
    rows = collect_sorted(daily_cart_forecast(spark, data_dir))
    assert len(rows) == 28 * len(
        {category for category, day in counts if day < FORECAST_START}
    )
    error = naive_error = 0
    for category, day, actual, forecast in rows:
        assert actual == counts.get((category, day), 0) and forecast >= 0
        baseline_day = FORECAST_START + dt.timedelta(
            (day - FORECAST_START).days % 7 - 7
        )
        error += abs(forecast - actual)
        naive_error += abs(counts.get((category, baseline_day), 0) - actual)
    assert error < naive_error


def split_purchases_at_cutoff(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    purchases_sql = f"""
        SELECT id_cliente, id_articulo_ppal, fecha_unix < {date_to_epoch(RECOMMENDATION_CUTOFF)}
        FROM carts
        WHERE paid AND id_cliente IS NOT NULL AND id_articulo_ppal IS NOT NULL AND fecha_unix > 0"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for client, article, is_before_cutoff in query(data_dir, purchases_sql):
        (train if is_before_cutoff else holdout)[client].add(article)
    return train, holdout


def get_validated_recommendations(
    spark, data_dir: str, purchases: dict[int, set]
) -> dict[int, set]:
    """Return recommendations by client, asserting each gets five unpurchased articles where possible."""
    known_articles = set().union(*purchases.values())
    by_client = defaultdict(list)
    for client, rank, article in collect_sorted(
        article_recommendations(spark, data_dir)
    ):
        by_client[client].append(article)
        assert (
            rank == len(by_client[client])
            and article in known_articles
            and article not in purchases[client]
        )
    for client, articles in purchases.items():
        assert (
            len(set(by_client[client]))
            == len(by_client[client])
            == min(5, len(known_articles) - len(articles))
        )
    return {client: set(articles) for client, articles in by_client.items()}


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    train, holdout = split_purchases_at_cutoff(data_dir)
    recommended = get_validated_recommendations(spark, data_dir, train)
    purchases = pd.Series(
        [article for articles in train.values() for article in articles]
    )
    best_sellers = (
        purchases.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    hits = baseline_hits = 0
    for client in train.keys() & holdout.keys():
        purchased = train[client]
        candidates = [
            article
            for article in best_sellers[: len(purchased) + 5]
            if article not in purchased
        ]
        hits += bool(recommended[client] & holdout[client])
        baseline_hits += bool(set(candidates[:5]) & holdout[client])
    assert hits > baseline_hits


def test_recommends_remaining_articles_when_few_are_unpurchased(cramped, awkward_dir):
    get_validated_recommendations(
        cramped, awkward_dir, split_purchases_at_cutoff(awkward_dir)[0]
    )


def test_personalized_recommendations_rank_above_best_sellers(any_spark):
    popular = [[1, 2, 3, 4]] * 9 + [[1, 2], [1]]
    niche = [[11, 12, 13]] * 2 + [[11, 12]]
    rows = [
        (client, item)
        for client, basket in enumerate(popular + niche)
        for item in basket
    ]
    recommended = defaultdict(list)
    for client, _, article in collect_sorted(
        recommend(make_df(any_spark, PURCHASES_SCHEMA, rows))
    ):
        recommended[client].append(article)
    assert recommended[9] == [3, 4, 11, 12, 13]
    assert recommended[13] == [13, 1, 2, 3, 4]


def test_candidate_count_scales_linearly_with_basket_size(spark):
    def count_candidates(basket_size: int) -> int:
        rng = random.Random(basket_size)
        rows = [
            (client, item)
            for client in range(40)
            for item in rng.sample(range(900), basket_size)
        ]
        with patch.object(recommendations, "_places_to_read", wraps=original_fn) as spy:
            recommend(make_df(spark, PURCHASES_SCHEMA, rows))
        return original_fn(*spy.call_args.args).count()

    original_fn = recommendations._places_to_read
    assert count_candidates(200) <= 2.1 * count_candidates(100)


def test_segments_have_lower_inertia_than_spend_quintiles(spark, data_dir):
    clients = (
        client_segments(spark, data_dir).toPandas().sort_values(["usd", "id_cliente"])
    )
    rfm_sql = """
        SELECT id_cliente, DATE '2024-01-01' - max(order_date), count(*), sum(dollars)::DOUBLE
        FROM carts WHERE paid AND id_cliente IS NOT NULL AND monto_dls > 0 AND fecha_unix > 0
            AND order_date < DATE '2024-01-01'
        GROUP BY id_cliente ORDER BY 4, 1"""
    assert np.allclose(clients[["id_cliente", *RFM_COLUMNS]], query(data_dir, rfm_sql))

    log_rfm = np.log1p(clients[list(RFM_COLUMNS)].to_numpy(float))
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(features))
    segments = clients["segment"].to_numpy()
    quintiles = indices * 5 // len(features)
    assert set(segments) == set(range(5))
    inertia, baseline_inertia = (
        compute_squared_distances(g)[indices, g].sum() for g in (segments, quintiles)
    )
    assert inertia <= 0.8 * baseline_inertia
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.95


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome", "another_future"),
    [
        (payment_propensity_model, PAYMENT_CUTOFF, "paid", {"estado_pago": 2}),
        (
            delivery_time_model,
            DELIVERY_CUTOFF,
            "actual_days",
            {"fecha_entrega": 2**31 - 1},
        ),
        (daily_cart_forecast, FORECAST_START, "actual_carts", {"id_articulo_ppal": 3}),
        (
            article_recommendations,
            RECOMMENDATION_CUTOFF,
            "none",
            {"id_articulo_ppal": 3},
        ),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, tmp_path, job, cutoff, outcome, another_future
):
    tables = generate_edge_case_tables()
    delivered_carts = [
        c for c in tables[CARTS] if (c["fecha_entrega"] or 0) >= (c["fecha_unix"] or 1)
    ]
    altered_carts = [
        (
            cart | another_future
            if (cart["fecha_unix"] or 0) >= date_to_epoch(cutoff)
            else cart
        )
        for cart in delivered_carts
    ]
    expected, actual = (
        collect_sorted(
            job(spark, write_shop(tmp_path / name, tables | {CARTS: carts})).drop(
                outcome
            )
        )
        for name, carts in (("real", delivered_carts), ("other", altered_carts))
    )
    assert expected and [row[:-1] for row in expected] == [row[:-1] for row in actual]
    assert [row[-1] for row in expected] == pytest.approx(
        [row[-1] for row in actual], abs=1e-9
    )


def test_forecast_uses_long_term_history(spark, tmp_path):
    def get_forecast_total(old_weekly_count: int) -> float:
        weeks = [
            week
            for week in range(1, 81)
            for _ in range(old_weekly_count if week > 40 else 20)
        ]
        days = (FORECAST_START - dt.timedelta(weeks=week) for week in weeks)
        carts = [
            {"id": n, "fecha_unix": date_to_epoch(day)} for n, day in enumerate(days)
        ]
        data_dir = write_shop(tmp_path / str(old_weekly_count), {CARTS: carts})
        return sum(
            row[-1] for row in collect_sorted(daily_cart_forecast(spark, data_dir))
        )

    assert get_forecast_total(20) == pytest.approx(4 * 20)
    assert get_forecast_total(10) > 4 * 21


def write_uplift_shop(output_dir, carts: list[tuple], num_campaigns: int) -> str:
    """Write a dataset of paid carts from (client, campaign, month, usd) tuples and return its path."""
    rows = [
        {"id": n, "id_cliente": client, "id_campania": campaign, "estado_pago": 1}
        | {"fecha_unix": date_to_epoch(dt.date(2023, month, 15)), "monto_dls": usd}
        for n, (client, campaign, month, usd) in enumerate(carts)
    ]
    tables = {
        CLIENTS: [{"id": n} for n in range(3000)],
        CAMPAIGNS: [{"id": n} for n in range(1, num_campaigns + 1)],
        PAYMENT_STATES: [{"id": 1, "estado": "Pago"}],
        CARTS: rows,
    }
    return write_shop(output_dir, tables)


def test_uplift_is_campaign_revenue_minus_control_baseline(spark, tmp_path):
    """Among similar clients, ten spend $10 with no campaign, five spend $30 in one, the rest $0."""
    carts = [(n, None, 3, 10.0) for n in range(10)] + [
        (n, 1, 3, 30.0) for n in range(10, 15)
    ]
    uplift_df = campaign_uplift(spark, write_uplift_shop(tmp_path, carts, 2))
    active, inactive = uplift_df.sort("id_campania").collect()
    assert (active.carts, active.usd, active.compared_usd) == (5, 150, 150)
    assert (active.baseline_usd, active.uplift_usd) == (50, 100)
    assert (inactive.carts, inactive.uplift_usd) == (0, None)


@pytest.mark.parametrize("effect", [0, 30])
def test_uplift_is_near_zero_for_random_campaigns_and_recovers_injected_effect(
    spark, tmp_path, effect
):
    """Month is a confounder: sales grow over time and each campaign runs for only a few months."""
    rng, carts = random.Random(1), []
    for _ in range(20_000):
        month = rng.randint(1, 10)
        campaign = 3 * month + rng.randint(-2, 10)
        usd = round(10 * month + rng.expovariate(1 / 20) + effect * (campaign == 20), 2)
        carts.append((rng.randrange(3000), campaign, month, usd))
    estimates = (
        campaign_uplift(spark, write_uplift_shop(tmp_path, carts, 40))
        .sort("id_campania")
        .collect()
    )
    treated = estimates[19]
    assert (
        abs(treated.uplift_usd - effect * treated.carts) < 3 * treated.uplift_std_error
    )
    if effect:
        assert treated.uplift_usd > 10 * treated.uplift_std_error
    else:
        assert (
            0.7
            < np.std([row.uplift_usd / row.uplift_std_error for row in estimates])
            < 1.3
        )
        assert abs(sum(row.uplift_usd for row in estimates)) < 0.001 * sum(
            row.usd for row in estimates
        )
