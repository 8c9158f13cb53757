"""Rental ledger jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.plans import rentals as P

from .conftest import assert_matches_sql, data_dir, duck, rows_of

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (P.rental_ledger_dedupe, P.LEDGER_DISTINCT_SQL),
    (P.rental_current_state, P.CURRENT_RENTALS_SQL),
    (P.check_not_null, P.LEDGER_MISSING_VALUES_SQL),
    (P.check_primary_key, P.LEDGER_KEY_CONFLICTS_SQL),
    (P.check_foreign_key, P.LEDGER_ORPHANS_SQL),
    (P.check_domain, P.LEDGER_BAD_STATUS_SQL),
    (P.assign_keys, P.RENTAL_SERIALS_SQL),
    (P.apply_defaults, P.OPENING_RENTALS_SQL),
    (P.mark_overdue_rentals, P.OVERDUE_RENTALS_SQL),
    (P.check_delete_restrict, P.RENTERS_BLOCKING_DELETE_SQL),
    (P.movie_retirement, P.EPISODE_RETIREMENT_SQL),
    (P.bridge_join, P.RENTAL_GENRES_SQL),
    (P.rental_join, P.RENTAL_KEYS_SQL),
    (P.rental_detail, P.RENTAL_REPORT_SQL),
    (P.rental_detail_export, P.RENTAL_REPORT_SQL),
    (P.rental_records_load, P.LOADED_RENTALS_SQL),
    (P.skewed_join_keys, P.HEAVY_LEDGER_KEYS_SQL),
    (P.renter_rental_summary, P.RENTER_RENTAL_SUMMARY_SQL),
    (P.genre_monthly_rentals, P.GENRE_MONTHLY_RENTALS_SQL),
    (P.rental_status_history, P.RENTAL_STATUS_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_profile_within_bounds(spark, folder):
    got = {r.column_name: r for r in P.approx_column_profile(spark, data_dir(folder)).collect()}
    con = duck(data_dir(folder))
    cols = [r[0] for r in con.execute("DESCRIBE rental_ledger").fetchall()]
    total = con.execute("SELECT count(*) FROM rental_ledger").fetchone()[0]
    assert set(got) == set(cols)
    for c in cols:
        nulls, distinct = con.execute(
            f"SELECT count(*) - count({c}), count(DISTINCT {c}) FROM rental_ledger").fetchone()
        assert got[c].rows == total and got[c].null_count == nulls
        assert abs(got[c].distinct_estimate - distinct) <= 0.05 * max(distinct, 1)


def test_assign_keys_independent_of_partitioning(spark):
    folder = data_dir("sf0.01")
    a = rows_of(P.assign_keys(spark, folder))
    ledger = spark.read.parquet(folder + "/rental_ledger.parquet")
    from tablewright.operators import ledger as L
    from tablewright.operators.keys import dense_sequence
    shuffled = ledger.repartition(13, F.rand(7))
    b = rows_of(dense_sequence(L.first_rental_dates(shuffled), ["first_date", "rental_id"],
                               "rental_no").select("rental_id", "rental_no"))
    assert a == b


def test_schema_validation_counts_constraints(spark):
    out = P.rental_schema_validation(spark, data_dir("sf0.01"))
    rows = {(r.table_name, r.constraint, r.columns): r.violations for r in out.collect()}
    assert rows[("movie_rental", "foreign_key", "customer_id")] > 0
    assert rows[("movie_rental", "check", "status")] > 0
    con = duck(data_dir("sf0.01"))
    overlong, nameless = con.execute("SELECT count(*) FILTER (length(rtrim(customer_name, ' ')) > 100), "
                                     "count(*) FILTER (customer_name IS NULL) FROM renter_accounts").fetchone()
    assert rows[("customer", "length", "customer_name")] == overlong
    assert rows[("customer", "not_null", "customer_name")] == nameless
    assert len(rows) == out.count() == 32
    assert rows[("genre", "primary_key", "genre_id")] == 0
    assert rows[("customer", "primary_key", "customer_id")] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_fee_assessment(spark, folder):
    assert_matches_sql(P.late_fee_assessment(spark, data_dir(folder)), data_dir(folder), P.LATE_FEES_SQL)
