"""Query plan tests for scan and shuffle behavior that results on small tables cannot reveal."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from cartlake.operators.skew import SALT
from cartlake.plans.changes.trusted_store import get_or_create_store
from cartlake.plans.reports.summaries import (
    payment_state_share,
    top_campaigns,
    top_provinces,
    trusted_reports,
)
from cartlake.plans.sales.articles import top_articles_by_province
from cartlake.plans.trusted.wide import build_wide_table
from cartlake.sources.catalog import CARTS, CLIENT_CHANGES
from cartlake.sources.tables import read_table, read_tables
from tests.support import write_shop


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def cart_columns_read(plan: str) -> set[str]:
    scans = re.findall(
        r"Location: .*carritos\.parquet.*\n(?:Pushed.*\n)?ReadSchema: (.*)", plan
    )
    return {name for schema in scans for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (payment_state_share, {"id", "estado_pago"}),
        (top_campaigns, {"id", "estado_pago", "id_campania", "monto_dls"}),
        (top_provinces, {"id", "id_cliente", "provincia", "monto_dls"}),
    ],
)
def test_report_reads_only_required_cart_columns(
    spark, awkward_dir, plan_of, job, columns
):
    assert cart_columns_read(plan_of(job(spark, awkward_dir))) == columns


def test_wide_table_prunes_unused_columns_and_avoids_python_udfs(
    spark, awkward_dir, plan_of
):
    plan = plan_of(build_wide_table(read_tables(spark, awkward_dir)))
    assert set(CARTS.core) <= cart_columns_read(plan) <= {*CARTS.core, *CARTS.optional}
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_tables_above_threshold_are_not_broadcast(cramped, awkward_dir, plan_of):
    assert "Broadcast" not in plan_of(
        build_wide_table(read_tables(cramped, awkward_dir))
    )


@pytest.mark.parametrize(("copies", "shuffles"), [(1, 0), (100, 1)])
def test_deduplication_adds_shuffle_only_for_heavily_duplicated_cart(
    cramped, tmp_path, plan_of, copies, shuffles
):
    carts = [{"id": n, "id_cliente": n % 3} for n in [*range(200), *[0] * copies]]
    plan = plan_of(
        build_wide_table(read_tables(cramped, write_shop(tmp_path, {CARTS: carts})))
    )
    exchanges = [
        set(re.findall(r"(\w+)#", spec))
        for spec in re.findall("hashpartitioning.*", plan)
    ]
    assert sum({"id", "courier"} <= keys for keys in exchanges) == shuffles
    assert exchanges.count({"id_cliente", SALT}) == 2


def test_rankings_apply_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(top_campaigns(spark, awkward_dir))
    assert re.search(
        "row_number.*Partial", plan_of(top_articles_by_province(spark, awkward_dir))
    )


def test_seven_reports_use_three_scans(spark, awkward_dir, plan_of):
    plan = plan_of(trusted_reports(spark, awkward_dir))
    assert len(re.findall("^Location: ", plan, re.MULTILINE)) == 3


def test_hot_keys_of_all_dimensions_are_detected_in_one_pass(cramped, awkward_dir):
    with patch(
        "cartlake.operators.skew.F.posexplode", wraps=posexplode
    ) as posexplode_spy:
        build_wide_table(read_tables(cramped, awkward_dir))
    assert posexplode_spy.call_count == 1


def max_shuffle_rows(df: DataFrame) -> int:
    """Execute `df` and return the row count of its largest shuffle. AQE must be disabled."""

    def max_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return max(
            [
                metric.get().value() if metric.isDefined() else 0,
                *map(max_records_written, children),
            ]
        )

    df.collect()
    return max_records_written(df._jdf.queryExecution().executedPlan())


def test_client_refresh_shuffles_only_affected_carts(cramped, tmp_path):
    tables = {
        CARTS: [{"id": n, "id_cliente": n % 100} for n in range(1001)],
        CLIENT_CHANGES: [{"id_novedad": 1, "lote": 1, "momento_unix": 1, "id": 0}],
    }
    data_dir = write_shop(tmp_path / "data", tables)
    changes = read_table(cramped, data_dir, CLIENT_CHANGES)
    store = get_or_create_store(cramped, data_dir, str(tmp_path))
    store.apply_client_changes("1", changes)
    cramped.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        max_shuffle_rows(store._carts_of(changes))
        == max_shuffle_rows(store.wide.read())
        == 11
    )
