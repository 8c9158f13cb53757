"""The end-to-end warehouse build: apply renter update files (renter table and
audit log), normalize the catalogue, load current rentals with a quarantine,
validate every constraint, publish the rental report as a view and export it
as CSV.  All tables are written under one folder; re-running on the same
inputs rewrites the same tables and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import constraints as C
from ..operators import ledger as L
from ..operators import mutate as M
from ..operators.audit import audit_records, number_records, LOG_COLUMNS
from ..session import job_dir
from ..sources.csvfiles import export_csv
from ..tables import CUSTOMER, DIRECTOR, GENRE, MOVIE, MOVIE_RENTAL, RENTER_COLUMNS, read_table
from . import catalog as CAT
from . import rentals as R
from . import renters as RN

WAREHOUSE_REPORT_SQL = R.RENTAL_REPORT_SQL.replace(
    "JOIN renter_accounts a USING (customer_id)",
    f"JOIN ({RN.UPSERTED_RENTERS_SQL}) a USING (customer_id)")


def build_warehouse(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Run every step and return the report read back from its CSV export."""
    accounts = read_table(spark, base_dir, "renter_accounts").select(*RENTER_COLUMNS)
    catalog = read_table(spark, base_dir, "movie_catalog")
    ledger = read_table(spark, base_dir, "rental_ledger")

    renters, accepted, _ = RN.apply_update_files(accounts, read_table(spark, base_dir, "renter_updates"))
    # Both feed the log, the checks and the writes; keep them instead of
    # recomputing (lost blocks are rebuilt from lineage).
    renters, accepted = renters.persist(), accepted.persist()
    changes = M.batch_changes(accounts, accepted, "customer_id", RENTER_COLUMNS, with_images=True)
    log = number_records(audit_records(changes, ["batch_id", "line_no", "first_arrival"]),
                         ["first_arrival", "batch_id", "line_no"]).select(*LOG_COLUMNS)

    tables = CAT.stored_keys(CAT.normalize_tables(catalog))
    current = L.current_state(ledger).checkpoint(eager=True)
    loaded, quarantine = R.load_rentals(current, renters.filter(F.col("customer_id").isNotNull()),
                                        catalog)
    loaded = loaded.checkpoint(eager=True)

    checks = CAT.normalized_checks(tables)
    checks["customer key"] = C.unique_violations(renters, ["customer_id"])
    checks["movie_rental key"] = C.key_violations(loaded, ["rental_id"])
    checks["movie_rental status"] = C.domain_violations(loaded, "status", R.RENTAL_STATUSES)
    checks["movie_rental customer"] = C.orphans(loaded, renters, ["customer_id"], ["customer_id"])
    checks["movie_rental movie"] = C.orphans(loaded, tables["movie"], ["movie_id"], ["movie_id"])
    checks["movie_rental values"] = C.null_violations(loaded, list(MOVIE_RENTAL.not_null), ["rental_id"])
    C.enforce_all(checks)
    # Single values may break their column's rules: they stay, and are listed for repair.
    ruled = {"movie": MOVIE, "genre": GENRE, "director": DIRECTOR}
    broken = C.broken_values(renters, CUSTOMER)
    for name, spec in ruled.items():
        broken = broken.unionByName(C.broken_values(tables[name], spec))
    broken.write.mode("overwrite").parquet(root + "/broken_values")

    renters.write.mode("overwrite").parquet(root + "/customer")
    log.write.mode("overwrite").parquet(root + "/customer_audit_log")
    CAT.write_tables(tables, root, ["movie", "movie_quarantine", "genre", "director",
                                    "movie_genre", "movie_director"])
    loaded.write.mode("overwrite").parquet(root + "/movie_rental")
    quarantine.write.mode("overwrite").parquet(root + "/movie_rental_quarantine")

    stored = spark.read.parquet(root + "/customer")
    movies = R.report_movies(catalog)
    report = R.rental_report(stored, current, movies).select(*R.REPORT_COLUMNS)
    report.createOrReplaceTempView("rental_detail")
    export_csv(report, root + "/rental_detail.csv")
    renters.unpersist()
    accepted.unpersist()
    return report


def rental_warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """End to end: renter updates, normalized catalogue, current rentals with
    quarantine, validated constraints, the report view and its CSV export.
    Returns the report rows."""
    return build_warehouse(spark, base_dir, job_dir(spark, "rental_warehouse_build"))
