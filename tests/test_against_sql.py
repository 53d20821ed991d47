"""Tests that each exact (non-approximate) query matches its reference SQL."""

import pytest

from sampletrail.audits import lookups
from sampletrail.models import sql as model_sql
from sampletrail.plans import sql as plan_sql
from sampletrail.plans import trials, views
from sampletrail.plans.warehouse import PUBLISHED_TABLES, Warehouse
from sampletrail.sources.systems import ExportFolder
from tests.support import assert_matches_sql


def build_test_cases(sql_module, *queries):
    """Pair each query function with the SQL statement of the same name in ``sql_module``."""
    return [
        pytest.param(
            query, getattr(sql_module, query.__name__.upper()), id=query.__name__
        )
        for query in queries
    ]


@pytest.mark.parametrize("table", PUBLISHED_TABLES)
def test_published_table_matches_sql(spark, built, table):
    published_df = Warehouse(spark, built.warehouse).table(table).read()
    assert_matches_sql(published_df, built.exports, getattr(model_sql, table.upper()))


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize(
    ("query", "statement"),
    build_test_cases(model_sql, trials.mart_data, trials.mart_send_sample),
)
def test_query_matches_sql_without_broadcast_joins(
    spark, odd_exports, query, statement
):
    assert_matches_sql(query(spark, odd_exports), odd_exports, statement)


@pytest.mark.usefixtures("nothing_broadcast")
def test_incremental_build_matches_sql_with_large_table_layout(
    spark, odd_exports, monkeypatch
):
    monkeypatch.setattr(ExportFolder, "size", lambda self, table: 32 * 1024**3)
    assert_matches_sql(
        trials.mart_data_incremental(spark, odd_exports),
        odd_exports,
        plan_sql.MART_DATA_INCREMENTAL,
    )


def test_results_do_not_depend_on_ansi_mode_or_time_zone(spark, odd_exports, configure):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    assert_matches_sql(
        trials.mart_data_agg(spark, odd_exports), odd_exports, model_sql.MART_DATA_AGG
    )
