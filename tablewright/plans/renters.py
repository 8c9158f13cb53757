"""Renter table jobs: keyed upserts of update files applied in arrival order,
inserts, updates and deletes, the before-and-after audit log (append, replay,
as-of), snapshot change sets, profiles and constraint checks."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import constraints as C
from ..operators import mutate as M
from ..operators import profile as PR
from ..operators.audit import append_audit, audit_records, replay
from ..session import job_dir
from ..tables import CUSTOMER, RENTER_COLUMNS, RENTER_VALUE_COLUMNS, read_table

KEY = "customer_id"
# Applying update files up to this moment gives the renter table as of then.
AS_OF = "2025-07-01 00:00:00"

_COLS = ", ".join(RENTER_COLUMNS)
_VALUE_COLS = ", ".join(RENTER_VALUE_COLUMNS)

EMAIL_CLASHES_SQL = """
SELECT email, count(*) AS occurrences FROM renter_accounts
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

OVERLONG_VALUES_SQL = """
SELECT customer_id, column_name, CAST(length(rtrim(v, ' ')) AS INTEGER) AS length FROM (
  SELECT customer_id, 'customer_name' AS column_name, customer_name AS v, 100 AS lim FROM renter_accounts
  UNION ALL SELECT customer_id, 'gender', gender, 10 FROM renter_accounts
  UNION ALL SELECT customer_id, 'phone', phone, 20 FROM renter_accounts
  UNION ALL SELECT customer_id, 'email', email, 100 FROM renter_accounts)
WHERE length(rtrim(v, ' ')) > lim
"""

RENTERS_WITHOUT_AGE_53_SQL = f"SELECT {_COLS} FROM renter_accounts WHERE age IS DISTINCT FROM '53'"

SEGMENT_FIX_SQL = f"""
SELECT customer_id, customer_name, gender,
       CASE WHEN segment = 'consumer' THEN 'Consumer' ELSE segment END AS segment,
       country, city, state, age, phone, email, coalesce(segment = 'consumer', false) AS changed
FROM renter_accounts
"""

UPDATE_BATCH_VERDICTS_SQL = """
WITH per AS (SELECT batch_id, min(file_name) AS file_name, min(arrived_at) AS first_arrival,
                    count(*) AS lines, count(*) - count(customer_id) AS null_keys
             FROM renter_updates GROUP BY batch_id),
rep AS (SELECT batch_id, count(*) AS repeated_keys FROM (
          SELECT batch_id, customer_id FROM renter_updates WHERE customer_id IS NOT NULL
          GROUP BY batch_id, customer_id HAVING count(*) > 1) GROUP BY batch_id)
SELECT per.*, coalesce(rep.repeated_keys, 0) AS repeated_keys,
       CASE WHEN coalesce(rep.repeated_keys, 0) > 0 THEN 'rejected' ELSE 'accepted' END AS verdict
FROM per LEFT JOIN rep USING (batch_id)
"""

_ACCEPTED_LINES_SQL = """
WITH b AS (SELECT batch_id, min(arrived_at) AS first_arrival FROM renter_updates GROUP BY batch_id),
rej AS (SELECT DISTINCT batch_id FROM renter_updates WHERE customer_id IS NOT NULL
        GROUP BY batch_id, customer_id HAVING count(*) > 1)
SELECT u.*, b.first_arrival FROM renter_updates u JOIN b USING (batch_id)
WHERE batch_id NOT IN (SELECT batch_id FROM rej) {extra}
"""


def _upserted_sql(extra: str = "") -> str:
    return f"""
WITH acc AS ({_ACCEPTED_LINES_SQL.format(extra=extra)}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                    ORDER BY first_arrival DESC, batch_id DESC) AS rn
                          FROM acc WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT {_COLS} FROM renter_accounts WHERE customer_id NOT IN (SELECT customer_id FROM latest)
UNION ALL SELECT {_COLS} FROM latest
UNION ALL SELECT {_COLS} FROM acc WHERE customer_id IS NULL
"""


UPSERTED_RENTERS_SQL = _upserted_sql()
RENTERS_AS_OF_SQL = _upserted_sql(
    f"AND b.first_arrival < TIMESTAMP '{AS_OF}'")

UPSERT_OPERATIONS_SQL = f"""
WITH acc AS ({_ACCEPTED_LINES_SQL.format(extra='')})
SELECT batch_id, line_no, customer_id,
  CASE WHEN customer_id IS NULL THEN 'INSERT'
       WHEN customer_id IN (SELECT customer_id FROM renter_accounts) THEN 'UPDATE'
       WHEN row_number() OVER (PARTITION BY customer_id ORDER BY first_arrival, batch_id) = 1
       THEN 'INSERT' ELSE 'UPDATE' END AS operation
FROM acc
"""

FIRST_SEEN_RENTERS_SQL = f"""
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                          ORDER BY arrived_at, batch_id, line_no) AS rn
                 FROM renter_updates WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT {_COLS}, batch_id, line_no FROM firsts
WHERE customer_id NOT IN (SELECT customer_id FROM renter_accounts)
UNION ALL SELECT {_COLS}, batch_id, line_no FROM renter_updates WHERE customer_id IS NULL
"""

NULL_KEY_INSERTS_SQL = f"""
SELECT {_COLS} FROM renter_accounts
UNION ALL SELECT CAST(NULL AS BIGINT), {_VALUE_COLS} FROM renter_updates WHERE customer_id IS NULL
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH after AS ({UPSERTED_RENTERS_SQL})
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'INSERT' WHEN a.customer_id IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS operation
FROM renter_accounts b FULL JOIN (SELECT * FROM after WHERE customer_id IS NOT NULL) a
  ON a.customer_id = b.customer_id
WHERE b.customer_id IS NULL OR a.customer_id IS NULL
   OR {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in RENTER_VALUE_COLUMNS)}
UNION ALL SELECT customer_id, 'INSERT' FROM after WHERE customer_id IS NULL
"""


def _accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "renter_accounts").select(*RENTER_COLUMNS)


def _updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "renter_updates")


def _bind_by_position(updates: DataFrame, meta: list[str]) -> DataFrame:
    """Update lines with their renter fields bound by position to the renter
    table's columns (the file layout follows the table's order)."""
    fields = [c for c in updates.columns if c not in meta]
    return updates.select(*meta, *[F.col(f).alias(c) for f, c in zip(fields, RENTER_COLUMNS)])


def _staged(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(verdicts per batch, accepted lines with first_arrival)."""
    lines = _bind_by_position(updates, ["batch_id", "line_no", "file_name", "arrived_at"])
    verdicts = M.batch_verdicts(lines, KEY, "batch_id", "arrived_at", "file_name")
    return verdicts, M.accepted_lines(lines, verdicts, "batch_id")


def apply_update_files(accounts: DataFrame, updates: DataFrame,
                       before: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply renter update files (batches) in arrival order, rejecting files
    that repeat a key.  Returns (new table, accepted lines, verdicts); with
    ``before``, only batches whose first line arrived before then apply."""
    verdicts, accepted = _staged(updates)
    if before is not None:
        accepted = accepted.filter(F.col("first_arrival") < F.lit(before).cast("timestamp_ntz"))
    table = M.apply_batches(accounts, accepted, KEY, RENTER_COLUMNS)
    return table, accepted, verdicts


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses held by two or more renters (exact comparison; NULLs
    never clash): (email, occurrences)."""
    return C.unique_violations(_accounts(spark, base_dir), ["email"]).select(
        "email", F.col("occurrences").cast("bigint"))


def check_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renter values longer than the declared customer columns allow:
    (customer_id, column_name, length)."""
    return C.length_violations(_accounts(spark, base_dir), CUSTOMER.lengths, [KEY])


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per renter column: rows, nulls, empties, distinct_values, max_length."""
    return PR.column_profile(_accounts(spark, base_dir))


def delete_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renters left after deleting those whose age text is exactly '53'
    (rows where the predicate is unknown stay)."""
    return M.delete(_accounts(spark, base_dir), F.col("age") == "53").table


def update_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renters with segment 'consumer' set to 'Consumer', with ``changed``."""
    return M.flag_updates(_accounts(spark, base_dir), F.col("segment") == "consumer",
                          {"segment": F.lit("Consumer")})


def renter_delete_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete renters aged '53', write the remaining table and log each removed
    row as a DELETE record (log_id in customer_id order, one time)."""
    change = M.delete(_accounts(spark, base_dir), F.col("age") == "53")
    root = job_dir(spark, "renter_delete_audit")
    change.table.write.mode("overwrite").parquet(root + "/renter_accounts")
    records = audit_records(change.changes.withColumn(KEY, F.col(f"old.{KEY}")), [KEY]) \
        .withColumn("transaction", F.lit("delete renters aged 53"))
    # Appended under its transaction: a rerun replaces its own records, same ids.
    return append_audit(records, stored_log(spark, base_dir, "renter_delete_audit"), [KEY], "transaction")


def update_batch_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per renter update file: accepted, or rejected for repeated keys,
    with its counts; rejected files' lines are written to a quarantine."""
    updates = _updates(spark, base_dir)
    verdicts = M.batch_verdicts(updates, KEY, "batch_id", "arrived_at", "file_name")
    rejected = verdicts.filter(F.col("verdict") == "rejected").select("batch_id")
    updates.join(rejected, "batch_id", "left_semi").write.mode("overwrite").parquet(
        job_dir(spark, "update_batch_validation") + "/rejected_lines")
    return verdicts.select("batch_id", "file_name", "first_arrival", "lines", "null_keys",
                           "repeated_keys", "verdict")


def upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change set of the keyed renter merge: (batch_id, line_no, customer_id,
    operation) for every line of an accepted update file."""
    _, accepted, _ = apply_update_files(_accounts(spark, base_dir), _updates(spark, base_dir))
    changes = M.batch_changes(_accounts(spark, base_dir), accepted, KEY, RENTER_COLUMNS)
    return changes.select("batch_id", "line_no", KEY, "operation")


def upsert_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every renter update file to the renter table by key (new keys
    inserted, matching keys overwritten, files repeating a key rejected whole);
    write the new table and the change set.  Returns the new table."""
    accounts = _accounts(spark, base_dir)
    table, accepted, _ = apply_update_files(accounts, _updates(spark, base_dir))
    accepted = accepted.persist()  # feeds both the change set and the new table
    table = M.apply_batches(accounts, accepted, KEY, RENTER_COLUMNS)
    root = job_dir(spark, "upsert_csv")
    M.batch_changes(accounts, accepted, KEY, RENTER_COLUMNS, with_images=True).write.mode("overwrite") \
        .parquet(root + "/renter_changes")
    table.write.mode("overwrite").parquet(root + "/renter_accounts")
    accepted.unpersist()
    return spark.read.parquet(root + "/renter_accounts")


def insert_ignore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renters first seen in update files, inserted without touching existing
    rows: a line is appended only if its key is in no existing row and on no
    earlier line; NULL-key lines always."""
    updates = _updates(spark, base_dir)
    rows = updates.select(*RENTER_COLUMNS, "batch_id", "line_no", "arrived_at")
    out = M.insert_ignore(_accounts(spark, base_dir), rows, KEY,
                          ["arrived_at", "batch_id", "line_no"])
    return out.select(*RENTER_COLUMNS, "batch_id", "line_no")


def insert_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every update line without a customer id appended by column name as a
    new renter with a NULL key; INSERT changes are written for the audit."""
    rows = _updates(spark, base_dir).filter(F.col(KEY).isNull()).select(*RENTER_VALUE_COLUMNS)
    change = M.insert(_accounts(spark, base_dir), rows, by_name=True)
    audit_records(change.changes).write.mode("overwrite").parquet(
        job_dir(spark, "insert_rows") + "/renter_changes")
    return change.table


def audit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit record per row changed by the renter merge: (batch_id, line_no,
    operation, old_data, new_data) with whole-row JSON images."""
    accounts = _accounts(spark, base_dir)
    _, accepted, _ = apply_update_files(accounts, _updates(spark, base_dir))
    changes = M.batch_changes(accounts, accepted, KEY, RENTER_COLUMNS, with_images=True)
    return audit_records(changes, ["batch_id", "line_no"])


def stored_log(spark: SparkSession, base_dir: str, job: str) -> str:
    """Where a job keeps the audit log of the renter table in ``base_dir``, from run
    to run."""
    return f"{job_dir(spark, job)}/of-{crc32(base_dir.rstrip('/').encode()):08x}/customer_audit_log"


def build_audit_log(spark: SparkSession, base_dir: str, log_path: str) -> DataFrame:
    """Apply the update files and append their audit records to the log at
    ``log_path`` in application order (log_id continues from the stored log);
    the new renter table is written beside it."""
    accounts = _accounts(spark, base_dir)
    _, accepted, _ = apply_update_files(accounts, _updates(spark, base_dir))
    accepted = accepted.persist()  # feeds both the log and the new table
    table = M.apply_batches(accounts, accepted, KEY, RENTER_COLUMNS)
    changes = M.batch_changes(accounts, accepted, KEY, RENTER_COLUMNS, with_images=True)
    records = audit_records(changes, ["batch_id", "line_no", "first_arrival"])
    log = append_audit(records, log_path, ["first_arrival", "batch_id", "line_no"], "batch_id")
    table.write.mode("overwrite").parquet(log_path.rstrip("/") + "_table")
    accepted.unpersist()
    return log


def audit_log_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The renter audit log accumulated across update files: log_id 1, 2, ...
    in application order (then line_no), one time per transaction."""
    return build_audit_log(spark, base_dir, stored_log(spark, base_dir, "audit_log_append"))


def audit_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The renter table rebuilt by replaying the audit log onto the starting
    table; equals the table ``upsert_csv`` writes."""
    path = job_dir(spark, "audit_replay", fresh=True) + "/customer_audit_log"
    log = build_audit_log(spark, base_dir, path)
    return replay(_accounts(spark, base_dir), log, KEY)


def audit_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The renter table as it stood at AS_OF: the starting table with the update
    files whose first line arrived before then."""
    table, _, _ = apply_update_files(_accounts(spark, base_dir), _updates(spark, base_dir), AS_OF)
    return table


def snapshot_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change set between the renter table before and after all update files:
    INSERT, DELETE or UPDATE (some column differs, NULL equal to NULL) per key;
    every NULL-key row of the after table is an INSERT."""
    before = _accounts(spark, base_dir)
    after, _, _ = apply_update_files(before, _updates(spark, base_dir))
    return snapshot_changes(before, after, KEY, RENTER_VALUE_COLUMNS)


def snapshot_changes(before: DataFrame, after: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Diff of two snapshots by key: one full outer join on the key."""
    b = before.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.struct(*values).alias("b"))
    a = after.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k2"), F.struct(*values).alias("a"))
    j = b.join(a, F.col("_k") == F.col("_k2"), "full")
    op = (F.when(F.col("_k").isNull(), F.lit("INSERT"))
          .when(F.col("_k2").isNull(), F.lit("DELETE"))
          .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("UPDATE")))
    keyed = j.select(F.coalesce("_k", "_k2").alias(key), op.alias("operation")) \
        .filter(F.col("operation").isNotNull())
    nulls = after.filter(F.col(key).isNull()).select(key, F.lit("INSERT").alias("operation"))
    return keyed.unionByName(nulls)


RENTER_DEDUPE_CANDIDATES_SQL = """
WITH r AS (SELECT customer_id, email, lower(trim(email, ' ')) AS folded_email FROM renter_accounts
           WHERE email IS NOT NULL AND trim(email, ' ') <> ''),
g AS (SELECT folded_email, count(*) AS renters FROM r GROUP BY folded_email HAVING count(*) > 1)
SELECT r.folded_email, r.customer_id, r.email, g.renters FROM r JOIN g USING (folded_email)
"""


def renter_dedupe_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renters whose e-mail addresses are equal after trimming blanks and
    lower-casing: the merges the unique e-mail constraint will force.  Groups
    are counted (combined map-side) and members found by a join on the
    folded address, so a very common address is never gathered in one task.
    (folded_email, customer_id, email, renters)."""
    accounts = _accounts(spark, base_dir).select(
        KEY, "email", F.lower(F.trim("email")).alias("folded_email"))
    accounts = accounts.filter(F.col("folded_email").isNotNull() & (F.col("folded_email") != ""))
    groups = (accounts.groupBy("folded_email").agg(F.count(F.lit(1)).alias("renters"))
              .filter(F.col("renters") > 1))
    return accounts.join(groups, "folded_email").select("folded_email", KEY, "email", "renters")
