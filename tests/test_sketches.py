"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from cartlake.plans.sketches.audiences import (
    approx_campaign_buyers,
    approx_campaign_overlap,
)
from cartlake.plans.sketches.profiles import (
    HEAVY_HITTER_KEYS,
    TICKET_QUANTILES,
    approx_amount_quantiles,
    approx_column_cardinality,
    approx_heavy_keys,
)
from cartlake.sources.catalog import ARTICLES, CARTS, CLIENTS
from cartlake.statements import build_statement
from tests.support import query, sample_dir, collect_sorted, write_shop


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.1")


def assert_close_counts(estimates: list[tuple], exact: list[tuple]) -> None:
    approx_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimates, exact)
    )
    assert len(estimates) == len(exact) and approx_counts.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert abs(approx_counts[key] - count) <= max(2, 0.1 * count), key
        assert (approx_counts[key] == 0) == (count == 0), key


def test_column_cardinalities(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{table.name}', '{name}', count(DISTINCT {name}) FROM {table.name}"
        for table in (CARTS, CLIENTS, ARTICLES)
        for name in table.columns
    )
    assert_close_counts(
        collect_sorted(approx_column_cardinality(spark, data_dir)),
        query(data_dir, exact_sql),
    )


def test_buyer_counts_at_every_grain(spark, data_dir):
    exact_sql = """
        SELECT ['campaign_month', 'campaign', 'month'][grouping(id_campania, period) + 1],
            id_campania, period, count(DISTINCT id_cliente)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS period FROM carts)
        WHERE paid AND id_cliente IS NOT NULL AND id_campania IS NOT NULL AND period IS NOT NULL
        GROUP BY GROUPING SETS ((id_campania, period), (id_campania), (period))"""
    assert_close_counts(
        collect_sorted(approx_campaign_buyers(spark, data_dir)),
        query(data_dir, exact_sql),
    )


def assert_overlaps_are_close(spark, data_dir: str) -> None:
    audiences_sql = """
        SELECT id_campania, list(DISTINCT id_cliente) FROM carritos
        WHERE id_campania IS NOT NULL AND id_cliente IS NOT NULL GROUP BY ALL"""
    audiences = {
        campaign: set(clients) for campaign, clients in query(data_dir, audiences_sql)
    }
    estimates = collect_sorted(approx_campaign_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, intersection_estimate in estimates:
        intersection = len(audiences[a] & audiences[b])
        union = len(audiences[a]) + len(audiences[b]) - intersection
        assert abs(union_estimate - union) <= 2 + 0.05 * union
        assert (
            abs(intersection_estimate - intersection)
            <= 2 + 0.01 * union + 0.1 * intersection
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_overlaps(spark, data_dir):
    assert_overlaps_are_close(spark, data_dir)


def test_overlaps_when_audiences_exceed_sketch_size(spark, tmp_path):
    audiences = [
        range(60_000),
        range(40_000, 90_000),
        range(59_900, 60_100),
        range(-5, 0),
    ]
    carts = (
        {"id_campania": campaign, "id_cliente": client}
        for campaign, clients in enumerate(audiences)
        for client in clients
    )
    assert_overlaps_are_close(spark, write_shop(tmp_path, {CARTS: carts}))


def test_heavy_hitters_are_exact_at_one_percent_threshold(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{key}', {key}, count(*) FROM carritos WHERE {key} IS NOT NULL GROUP BY {key}
        HAVING 100 * count(*) >= (SELECT count(*) FROM carritos)"""
        for key in HEAVY_HITTER_KEYS
    )
    assert collect_sorted(approx_heavy_keys(spark, data_dir)) == sorted(
        query(data_dir, exact_sql)
    )


def test_ticket_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    amounts_sql = f"""
        SELECT province, list(monto_dls ORDER BY monto_dls)
        FROM carts JOIN ({build_statement("cart_provinces")}) USING (id)
        WHERE paid AND monto_dls IS NOT NULL GROUP BY province"""
    amounts = dict(query(data_dir, amounts_sql))
    estimates = collect_sorted(approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts)
    for province, n, *quantiles in estimates:
        assert n == len(amounts[province]) and quantiles == sorted(quantiles)
        for probability, value in zip(TICKET_QUANTILES.values(), quantiles):
            lower_rank = bisect_left(amounts[province], value)
            upper_rank = bisect_right(amounts[province], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.01) * n + 1
                and upper_rank >= (probability - 0.01) * n - 1
            )
