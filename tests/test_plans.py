"""Physical-plan checks: jobs stay in the JVM (no Python evaluation except the
two documented UDFs), never funnel a table into one partition, and read only
the columns they use."""

from __future__ import annotations

import pytest

from tablewright.plans import catalog, rentals, renters, uploads

from .conftest import data_dir

JVM_ONLY = [catalog.lateral_explode, catalog.distinct_values, catalog.build_bridge,
            catalog.first_normal_form, catalog.ordered_string_agg, catalog.list_item_anomalies,
            catalog.typed_projection, catalog.catalog_cast_quarantine, catalog.check_dependency,
            rentals.rental_detail, rentals.rental_join, rentals.bridge_join,
            rentals.check_foreign_key, rentals.check_not_null, rentals.check_primary_key,
            rentals.skewed_join_keys, rentals.approx_column_profile, rentals.genre_monthly_rentals,
            renters.upsert, renters.audit_changes, renters.insert_ignore, renters.check_length,
            renters.column_profile, renters.snapshot_change_set]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_and_no_single_partition(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan


def test_only_upload_parsing_uses_python(spark):
    plan = plan_of(uploads.conform_columns(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_report_reads_only_used_columns(spark):
    plan = plan_of(rentals.rental_detail(spark, data_dir("sf0.001")))
    assert "fullplot" not in plan and "imdbvotes" not in plan and "email" not in plan
    assert "return_date" not in plan
