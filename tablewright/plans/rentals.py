"""Rental ledger jobs: de-duplication, the current state of every rental,
constraint checks on the ledger, serial numbers, overdue detection, the rental
report (a view joining renters, rentals, movies and rolled-up genres and
directors) and its CSV export."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import strict_date, strict_int
from ..functions.lists import list_items, rollup
from ..operators import constraints as C
from ..operators import ledger as L
from ..operators import mutate as M
from ..operators import normalize as N
from ..operators import profile as PR
from ..operators.audit import audit_records, number_records
from ..operators.keys import dense_sequence
from ..session import checkpoint_dir, job_dir
from ..sources.csvfiles import export_csv
from ..sources.csvrecords import read_large_csv
from ..tables import MOVIE_RENTAL, RENTAL_COLUMNS, RENTAL_STATUSES, read_table
from . import catalog as CAT

# The as-of date of the overdue report.
OVERDUE_AS_OF = "2026-06-30"
# Keys holding at least this share of ledger rows are reported as join skew.
SKEW_SHARE = 0.01

CURRENT_RENTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM rental_ledger),
r AS (SELECT *, lower(trim(status, ' ')) AS s,
             CASE lower(trim(status, ' ')) WHEN 'rented' THEN 1 WHEN 'late' THEN 2
                  WHEN 'returned' THEN 3 WHEN 'lost' THEN 3 END AS rnk FROM d),
c AS (SELECT *, row_number() OVER (PARTITION BY rental_id
                                   ORDER BY rnk DESC, recorded_at DESC, entry_id DESC) AS rn
      FROM r WHERE rnk IS NOT NULL)
SELECT rental_id, customer_id, movie_id, rental_date, due_date, return_date, s AS status
FROM c WHERE rn = 1
"""

LEDGER_DISTINCT_SQL = "SELECT DISTINCT * FROM rental_ledger"

LEDGER_MISSING_VALUES_SQL = """
SELECT DISTINCT entry_id, column_name FROM (
  SELECT entry_id, 'customer_id' AS column_name FROM rental_ledger WHERE customer_id IS NULL
  UNION ALL SELECT entry_id, 'movie_id' FROM rental_ledger WHERE movie_id IS NULL
  UNION ALL SELECT entry_id, 'rental_date' FROM rental_ledger WHERE rental_date IS NULL
  UNION ALL SELECT entry_id, 'due_date' FROM rental_ledger WHERE due_date IS NULL)
"""

LEDGER_KEY_CONFLICTS_SQL = """
SELECT rental_id, status, count(*) AS occurrences,
       CASE WHEN rental_id IS NULL OR status IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM rental_ledger GROUP BY rental_id, status
HAVING count(*) > 1 OR rental_id IS NULL OR status IS NULL
"""

LEDGER_ORPHANS_SQL = """
SELECT DISTINCT entry_id, 'customer_id' AS column_name, customer_id AS value FROM rental_ledger
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter_accounts)
UNION
SELECT DISTINCT entry_id, 'movie_id', movie_id FROM rental_ledger
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_catalog)
"""

LEDGER_BAD_STATUS_SQL = """
SELECT DISTINCT entry_id, status FROM rental_ledger
WHERE status IS NOT NULL AND status NOT IN ('rented', 'returned', 'late', 'lost')
"""

RENTAL_SERIALS_SQL = """
SELECT rental_id, row_number() OVER (ORDER BY first_date, rental_id) AS rental_no
FROM (SELECT rental_id, min(rental_date) AS first_date FROM rental_ledger GROUP BY rental_id)
"""

OPENING_RENTALS_SQL = """
SELECT DISTINCT rental_id, customer_id, movie_id, rental_date, due_date,
       CAST(NULL AS DATE) AS return_date, 'rented' AS status
FROM rental_ledger WHERE lower(trim(status, ' ')) = 'rented'
"""

OVERDUE_RENTALS_SQL = f"""
WITH rental_ledger AS (SELECT * FROM rental_ledger WHERE recorded_at < TIMESTAMP '{OVERDUE_AS_OF} 00:00:00'),
cur AS ({CURRENT_RENTALS_SQL})
SELECT rental_id, customer_id, due_date,
       CAST(DATE '{OVERDUE_AS_OF}' - due_date AS INTEGER) AS days_overdue, 'late' AS new_status
FROM cur WHERE status = 'rented' AND due_date IS NOT NULL AND due_date < DATE '{OVERDUE_AS_OF}'
"""

RENTERS_BLOCKING_DELETE_SQL = """
SELECT a.customer_id, count(DISTINCT l.rental_id) AS rentals
FROM renter_accounts a JOIN rental_ledger l USING (customer_id)
WHERE a.age = '53' GROUP BY a.customer_id
"""

EPISODE_RETIREMENT_SQL = """
SELECT movie_id, CASE WHEN movie_id IN (SELECT movie_id FROM rental_ledger WHERE movie_id IS NOT NULL)
                      THEN 'refused' ELSE 'deleted' END AS outcome
FROM movie_catalog WHERE type = 'episode'
"""

RENTAL_GENRES_SQL = f"""
SELECT c.rental_id, c.movie_id, b.item_name AS genre_name
FROM ({CURRENT_RENTALS_SQL}) c JOIN ({CAT.BRIDGE_PAIRS_SQL}) b USING (movie_id)
WHERE b.kind = 'genre'
"""

_REPORT_FROM = f"""
FROM ({CURRENT_RENTALS_SQL}) c
JOIN renter_accounts a USING (customer_id)
JOIN ({CAT.TYPED_MOVIES_SQL}) t USING (movie_id)
JOIN ({CAT.MOVIE_ROLLUPS_SQL}) r USING (movie_id)
WHERE r.genre_names IS NOT NULL AND r.director_names IS NOT NULL
"""

RENTAL_KEYS_SQL = f"SELECT c.rental_id, c.customer_id, c.movie_id {_REPORT_FROM}"

RENTAL_REPORT_SQL = rf"""
SELECT a.customer_name,
       CASE WHEN regexp_matches(a.age, '^[ \t]*[+-]?[0-9]+[ \t]*$')
            THEN TRY_CAST(trim(replace(a.age, chr(9), ' ')) AS INTEGER) END AS age,
       t.title, t.release_date, r.director_names AS director_name, r.genre_names AS genre_name,
       c.rental_date
{_REPORT_FROM}
"""

LOADED_RENTALS_SQL = f"""
SELECT c.* FROM ({CURRENT_RENTALS_SQL}) c
WHERE c.customer_id IN (SELECT customer_id FROM renter_accounts)
  AND c.movie_id IN (SELECT movie_id FROM movie_catalog)
  AND c.rental_date IS NOT NULL AND c.due_date IS NOT NULL
"""

HEAVY_LEDGER_KEYS_SQL = f"""
WITH k AS (SELECT 'customer_id' AS column_name, customer_id AS value FROM rental_ledger
           UNION ALL SELECT 'movie_id', movie_id FROM rental_ledger)
SELECT column_name, value, count(*) / (SELECT count(*) FROM rental_ledger) AS share
FROM k WHERE value IS NOT NULL GROUP BY column_name, value
HAVING count(*) >= {SKEW_SHARE} * (SELECT count(*) FROM rental_ledger)
"""


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rental_ledger")


def rental_ledger_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger without re-delivered copies (rows equal in every column)."""
    return L.dedupe(_ledger(spark, base_dir))


def rental_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per rental, independent of the order and repetition of
    ledger rows; written as the current rental table."""
    current = L.current_state(_ledger(spark, base_dir))
    path = job_dir(spark, "rental_current_state") + "/movie_rental"
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows missing a value the declared rental table requires:
    (entry_id, column_name)."""
    ledger = _ledger(spark, base_dir)
    required = ["customer_id", "movie_id", "rental_date", "due_date"]
    return C.null_violations(ledger, required, ["entry_id"]).distinct()


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """(rental_id, status) values of the ledger that repeat or have a NULL part,
    counted over all rows as delivered."""
    v = C.key_violations(_ledger(spark, base_dir), ["rental_id", "status"])
    return v.select("rental_id", "status", F.col("occurrences").cast("bigint"), "reason")


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows naming a renter or a movie that does not exist:
    (entry_id, column_name, value).  One scan of the ledger with two left joins
    against the distinct parent keys (broadcast when measured small, else
    sort-merge with the walk-in renter's key split), then the missing
    references are exploded; NULL references are not orphans."""
    ledger = _ledger(spark, base_dir).select("entry_id", "customer_id", "movie_id")
    renters = read_table(spark, base_dir, "renter_accounts").select(
        F.col("customer_id").alias("_c")).distinct()
    movies = read_table(spark, base_dir, "movie_catalog").select(
        F.col("movie_id").alias("_m")).distinct()
    joined = (ledger.join(renters, F.col("customer_id") == F.col("_c"), "left")
              .join(movies, F.col("movie_id") == F.col("_m"), "left"))
    missing = F.filter(F.array(
        F.when(F.col("customer_id").isNotNull() & F.col("_c").isNull(),
               F.struct(F.lit("customer_id").alias("column_name"),
                        F.col("customer_id").alias("value"))),
        F.when(F.col("movie_id").isNotNull() & F.col("_m").isNull(),
               F.struct(F.lit("movie_id").alias("column_name"),
                        F.col("movie_id").alias("value")))), lambda x: x.isNotNull())
    return (joined.select("entry_id", F.explode(missing).alias("v"))
            .select("entry_id", "v.column_name", "v.value").distinct())


def check_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows whose status is not exactly one of the allowed values
    (NULL passes): (entry_id, status)."""
    ledger = _ledger(spark, base_dir).select("entry_id", "status")
    return C.domain_violations(ledger, "status", RENTAL_STATUSES).distinct()


def assign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense serial numbers for rentals in order of their earliest rental date,
    ties by rental_id, independent of partitioning: (rental_id, rental_no)."""
    firsts = L.first_rental_dates(_ledger(spark, base_dir))
    return dense_sequence(firsts, ["first_date", "rental_id"], "rental_no").select(
        "rental_id", "rental_no")


def apply_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening rentals inserted without naming status or return_date, so the
    column defaults fill them ('rented', NULL)."""
    ledger = _ledger(spark, base_dir)
    opening = (ledger.filter(L.normalized_status("status") == "rented")
               .select("rental_id", "customer_id", "movie_id", "rental_date", "due_date")
               .distinct())
    return C.apply_defaults(opening, MOVIE_RENTAL)


def mark_overdue_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals still out past their due date as of OVERDUE_AS_OF (ledger rows
    recorded before that day only): (rental_id, customer_id, due_date,
    days_overdue, new_status).  The rental table is written with those rentals
    marked 'late' and each changed row is written to an audit log."""
    as_of = F.lit(OVERDUE_AS_OF).cast("date")
    ledger = _ledger(spark, base_dir).filter(F.col("recorded_at") < as_of.cast("timestamp_ntz"))
    # Read by the table write, the audit log and the result: merge once.
    checkpoint_dir(spark)
    current = L.current_state(ledger).checkpoint(eager=True)
    overdue_pred = ((F.col("status") == "rented") & F.col("due_date").isNotNull()
                    & (F.col("due_date") < as_of))
    change = M.update(current, overdue_pred, {"status": F.lit("late")})
    root = job_dir(spark, "mark_overdue_rentals")
    change.table.write.mode("overwrite").parquet(root + "/movie_rental")
    records = audit_records(change.changes.withColumn("rental_id", F.col("old.rental_id")),
                            ["rental_id"])
    number_records(records, ["rental_id"]).drop("rental_id").write.mode("overwrite") \
        .parquet(root + "/rental_audit_log")
    return current.filter(overdue_pred).select(
        "rental_id", "customer_id", "due_date",
        F.datediff(as_of, F.col("due_date")).cast("int").alias("days_overdue"),
        F.lit("late").alias("new_status"))


FEE_PER_DAY, FEE_LOST = "1.50", "30.00"

LATE_FEES_SQL = f"""
WITH c AS ({CURRENT_RENTALS_SQL.replace("s AS status", "s AS status, recorded_at")}),
e AS (SELECT *, date_diff('day', due_date, CASE status WHEN 'lost' THEN CAST(recorded_at AS DATE) ELSE return_date END) AS d
      FROM c WHERE status IN ('returned', 'lost'))
SELECT rental_id, customer_id, status, due_date, return_date,
       CASE WHEN d IS NULL THEN NULL WHEN d < 0 THEN 0 ELSE d END AS days_past_due,
       CASE WHEN d IS NULL THEN NULL ELSE CAST(CASE WHEN d < 0 THEN 0 ELSE d END * {FEE_PER_DAY}
            + CASE status WHEN 'lost' THEN {FEE_LOST} ELSE 0 END AS DECIMAL(14, 2)) END AS fee
FROM e
"""


def late_fee_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days past due and the fee owed for every returned or lost rental, to check
    billing against the ledger.  A lost rental counts until the day its loss was
    recorded and costs FEE_LOST more; without a due or end date nothing is known."""
    ledger = _ledger(spark, base_dir).withColumn("recorded_on", F.col("recorded_at").cast("date"))
    ended = L.current_state(ledger, ["customer_id", "status", "due_date", "return_date", "recorded_on"]) \
        .filter(F.col("status").isin("returned", "lost"))
    lost = F.col("status") == "lost"
    days = F.datediff(F.when(lost, F.col("recorded_on")).otherwise(F.col("return_date")), "due_date")
    days = F.when(days.isNotNull(), F.greatest(days, F.lit(0)))
    fee = days * F.lit(FEE_PER_DAY).cast("decimal(5,2)") + F.when(lost, F.lit(FEE_LOST)).otherwise("0").cast("decimal(5,2)")
    return ended.select("rental_id", "customer_id", "status", "due_date", "return_date",
                        days.cast("int").alias("days_past_due"), fee.cast("decimal(14,2)").alias("fee"))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ledger column: exact rows and null_count, estimated distinct values
    (HyperLogLog++, about 1% relative error) in one pass."""
    return PR.approx_column_profile(_ledger(spark, base_dir), 0.01)


def skewed_join_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renter and movie keys holding at least 1% of ledger rows, the keys that
    skew joins on those columns: (column_name, value, share)."""
    return PR.heavy_keys(_ledger(spark, base_dir), ["customer_id", "movie_id"], SKEW_SHARE)


def check_delete_restrict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refused deletions: renters with age text '53' that have rentals, with
    their number of distinct rentals (customer_id, rentals)."""
    renters = read_table(spark, base_dir, "renter_accounts")
    doomed = renters.filter(F.col("age") == "53").select("customer_id")
    ledger = _ledger(spark, base_dir).select("customer_id", "rental_id").distinct()
    blocked = C.blocked_deletes(ledger, doomed, ["customer_id"])
    return blocked.groupBy("customer_id").agg(F.count("rental_id").alias("rentals"))


def movie_retirement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retire episodes: those never rented are deleted with their bridge rows
    (tables rewritten), those with rentals are refused: (movie_id, outcome)."""
    catalog = read_table(spark, base_dir, "movie_catalog")
    ledger = _ledger(spark, base_dir)
    checkpoint_dir(spark)
    candidates = catalog.filter(F.col("type") == "episode").select("movie_id")
    # Decided once for the three writes and the result.
    refused = C.blocked_deletes(candidates, ledger, ["movie_id"]).checkpoint(eager=True)
    deleted = candidates.join(refused, "movie_id", "left_anti").checkpoint(eager=True)
    root = job_dir(spark, "movie_retirement")
    movie = N.typed_movies(catalog).drop("_bad_year", "_bad_released")
    movie.join(deleted, "movie_id", "left_anti").write.mode("overwrite").parquet(root + "/movie")
    pairs = N.bridge_pairs(catalog, "movie_id", CAT.LISTS).join(deleted, "movie_id", "left_anti")
    for kind in CAT.LISTS:
        pairs.filter(F.col("kind") == kind).write.mode("overwrite").parquet(f"{root}/movie_{kind}")
    return (refused.select("movie_id", F.lit("refused").alias("outcome"))
            .unionByName(deleted.select("movie_id", F.lit("deleted").alias("outcome"))))


def bridge_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rentals resolved through the movie_genre bridge to genre names:
    (rental_id, movie_id, genre_name), one row per rental and genre."""
    current = L.current_state(_ledger(spark, base_dir), ["movie_id"])
    catalog = read_table(spark, base_dir, "movie_catalog")
    genres = N.bridge_pairs(catalog, "movie_id", ["genre"]).select(
        "movie_id", F.col("item_name").alias("genre_name"))
    return current.join(genres, "movie_id", "inner").select("rental_id", "movie_id", "genre_name")


def report_movies(catalog: DataFrame) -> DataFrame:
    """Movies that can appear in the report: typed title and release date with
    their genre and director roll-ups, only movies having both."""
    return catalog.select(
        "movie_id", "title", strict_date("released").alias("release_date"),
        rollup(list_items("director")).alias("director_name"),
        rollup(list_items("genre")).alias("genre_name"),
    ).filter(F.col("director_name").isNotNull() & F.col("genre_name").isNotNull())


def rental_report(renters: DataFrame, current: DataFrame, movies: DataFrame) -> DataFrame:
    """The rental detail rows: a rental survives only with a known renter and a
    movie having genres and directors (inner joins).  Roll-ups are computed per
    movie before the join, so rentals do not multiply.  Join sides are chosen
    at run time: adaptive execution broadcasts a side only once its measured
    size is under the broadcast threshold and splits skewed keys (the store's
    walk-in renter, hit movies) otherwise."""
    people = renters.select("customer_id", "customer_name", strict_int("age").alias("age"))
    return (current.select("rental_id", "customer_id", "movie_id", "rental_date")
            .join(people, "customer_id", "inner")
            .join(movies, "movie_id", "inner"))


def _report(spark: SparkSession, base_dir: str, renters: DataFrame | None = None) -> DataFrame:
    renters = renters if renters is not None else read_table(spark, base_dir, "renter_accounts")
    current = L.current_state(_ledger(spark, base_dir), ["customer_id", "movie_id", "rental_date"])
    movies = report_movies(read_table(spark, base_dir, "movie_catalog"))
    return rental_report(renters, current, movies)


REPORT_COLUMNS = ["customer_name", "age", "title", "release_date", "director_name",
                  "genre_name", "rental_date"]


def rental_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rental report, published as the view ``rental_detail``: customer
    name and age, movie title, release date, rolled-up directors and genres,
    rental date; one row per current rental."""
    report = _report(spark, base_dir).select(*REPORT_COLUMNS)
    report.createOrReplaceTempView("rental_detail")
    return report


def rental_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the rentals that survive the report's five-way inner join:
    (rental_id, customer_id, movie_id)."""
    return _report(spark, base_dir).select("rental_id", "customer_id", "movie_id")


def rental_detail_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the rental report to one CSV file with a header and return the
    file read back under the report's types."""
    report = rental_detail(spark, base_dir)
    path = job_dir(spark, "rental_detail_export") + "/rental_detail.csv"
    export_csv(report, path, single_file=True)
    return read_large_csv(spark, path, report.schema)


def load_rentals(current: DataFrame, renters: DataFrame, movies: DataFrame,
                 keep: list[str] | None = None, broken: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split current rentals into rows that satisfy the declared rental table
    (known renter and movie, required dates present) and a quarantine with the
    first broken constraint.  ``keep`` names further columns of the rows, and
    ``broken`` one that holds a constraint found broken before."""
    known_c = renters.select(F.col("customer_id").alias("_c")).distinct()
    known_m = movies.select(F.col("movie_id").alias("_m")).distinct()
    flagged = (current.join(known_c, F.col("customer_id") == F.col("_c"), "left")
               .join(known_m, F.col("movie_id") == F.col("_m"), "left"))
    reason = (F.when(F.col("_c").isNull(), F.lit("customer_id foreign key"))
              .when(F.col("movie_id").isNull(), F.lit("movie_id not null"))
              .when(F.col("_m").isNull(), F.lit("movie_id foreign key"))
              .when(F.col("rental_date").isNull(), F.lit("rental_date not null"))
              .when(F.col("due_date").isNull(), F.lit("due_date not null")))
    flagged = flagged.withColumn("reason", F.coalesce(broken, reason) if broken else reason) \
        .drop("_c", "_m", *([broken] if broken else []))
    return (flagged.filter(F.col("reason").isNull()).select(*(keep or []), *RENTAL_COLUMNS),
            flagged.filter(F.col("reason").isNotNull()))


def stored_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared rental table that the loads of ``base_dir`` maintain, with ``added_by``:
    the job that added a row."""
    schema = T.StructType([*MOVIE_RENTAL.schema.fields, T.StructField("added_by", T.StringType())])
    return spark.read.schema(schema).parquet(rental_table_path(spark, base_dir))


def rental_table_path(spark: SparkSession, base_dir: str) -> str:
    return job_dir(spark, "rental_records_load") + f"/of-{crc32(base_dir.rstrip('/').encode()):08x}/movie_rental"


def rental_records_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load current rentals into the declared rental table, in place of all that it holds;
    rows breaking its constraints are written to a quarantine with the broken constraint."""
    checkpoint_dir(spark)
    current = L.current_state(_ledger(spark, base_dir)).checkpoint(eager=True)
    loaded, rejected = load_rentals(current, read_table(spark, base_dir, "renter_accounts"),
                                    read_table(spark, base_dir, "movie_catalog"))
    rejected.write.mode("overwrite").parquet(job_dir(spark, "rental_records_load") + "/movie_rental_quarantine")
    (loaded.withColumn("added_by", F.lit("ledger")).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("added_by").parquet(rental_table_path(spark, base_dir)))
    return stored_rentals(spark, base_dir).filter(F.col("added_by") == "ledger").drop("added_by")


def rental_schema_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared constraint of the rental schema checked over the tables
    built from the raw inputs: (table_name, constraint, columns, violations)."""
    from ..tables import CUSTOMER, DIRECTOR, GENRE, MOVIE, MOVIE_DIRECTOR, MOVIE_GENRE
    renters = read_table(spark, base_dir, "renter_accounts")
    customer = renters.select("customer_id", "customer_name", "gender",
                              strict_int("age").alias("age"), "phone", "email")
    catalog = read_table(spark, base_dir, "movie_catalog")
    # Every constraint reads these again.
    checkpoint_dir(spark)
    tables = CAT.stored_keys(CAT.normalize_tables(catalog))
    movie = N.typed_movies(catalog).drop("_bad_year", "_bad_released").checkpoint()
    # The status as delivered: the recognised form always passes.
    delivered = _ledger(spark, base_dir).withColumn("delivered", F.col("status"))
    rental = L.current_state(delivered, [c if c != "status" else "delivered" for c in RENTAL_COLUMNS[1:]]) \
        .withColumnRenamed("delivered", "status").checkpoint()
    parents = {"customer": customer, "movie": movie, "genre": tables["genre"],
               "director": tables["director"]}
    checks = [C.validate_table(customer, CUSTOMER, parents),
              C.validate_table(movie, MOVIE, parents),
              C.validate_table(tables["genre"], GENRE, parents),
              C.validate_table(tables["director"], DIRECTOR, parents),
              C.validate_table(tables["movie_genre"], MOVIE_GENRE, parents),
              C.validate_table(tables["movie_director"], MOVIE_DIRECTOR, parents),
              C.validate_table(rental, MOVIE_RENTAL, parents)]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


RENTER_RENTAL_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS rentals,
       count(*) FILTER (WHERE status IN ('rented', 'late')) AS still_out,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'returned') AS returned,
       count(*) FILTER (WHERE status = 'lost') AS lost,
       min(rental_date) AS first_rental, max(rental_date) AS last_rental
FROM ({CURRENT_RENTALS_SQL}) GROUP BY customer_id
"""

GENRE_MONTHLY_RENTALS_SQL = f"""
SELECT b.item_name AS genre_name, CAST(date_trunc('month', c.rental_date) AS DATE) AS month,
       count(*) AS rentals
FROM ({CURRENT_RENTALS_SQL}) c JOIN ({CAT.BRIDGE_PAIRS_SQL}) b USING (movie_id)
WHERE b.kind = 'genre' AND c.rental_date IS NOT NULL
GROUP BY b.item_name, month
"""


def renter_rental_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per renter with rentals, from the current rental state: rentals,
    still_out (rented or late), late, returned, lost, first and last rental
    date.  One aggregation by renter, combined map-side, so the walk-in
    account's share of the ledger costs nothing extra."""
    current = L.current_state(_ledger(spark, base_dir), ["customer_id", "rental_date", "status"])
    s = F.col("status")
    return current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count(F.when(s.isin("rented", "late"), 1)).alias("still_out"),
        F.count(F.when(s == "late", 1)).alias("late"),
        F.count(F.when(s == "returned", 1)).alias("returned"),
        F.count(F.when(s == "lost", 1)).alias("lost"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"))


def genre_monthly_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rentals per genre and month of rental date.  Rentals are first
    counted per (movie, month), so hit movies collapse to one row per month
    before the join with the genre bridge; the join then multiplies only those
    counts by each movie's genres."""
    current = L.current_state(_ledger(spark, base_dir), ["movie_id", "rental_date"])
    per_movie = (current.filter(F.col("rental_date").isNotNull())
                 .groupBy("movie_id", F.trunc("rental_date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n")))
    genres = N.bridge_pairs(read_table(spark, base_dir, "movie_catalog"), "movie_id", ["genre"])
    return (per_movie.join(genres.select("movie_id", F.col("item_name").alias("genre_name")),
                           "movie_id")
            .groupBy("genre_name", "month").agg(F.sum("n").cast("bigint").alias("rentals")))


RENTAL_STATUS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT rental_id, entry_id, recorded_at, lower(trim(status, ' ')) AS status,
                  CASE lower(trim(status, ' ')) WHEN 'rented' THEN 1 WHEN 'late' THEN 2
                       WHEN 'returned' THEN 3 WHEN 'lost' THEN 3 END AS rnk
           FROM rental_ledger),
o AS (SELECT *, row_number() OVER w AS step, lag(recorded_at) OVER w AS prev
      FROM r WHERE rnk IS NOT NULL
      WINDOW w AS (PARTITION BY rental_id ORDER BY rnk, recorded_at, entry_id))
SELECT rental_id, CAST(step AS INTEGER) AS step, status, recorded_at,
       CAST(date_diff('day', CAST(prev AS DATE), CAST(recorded_at AS DATE)) AS INTEGER)
         AS days_since_previous
FROM o
"""


def rental_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rental's recognised state changes in lifecycle order (status rank,
    then recorded_at, then entry_id, the order whose last step is the current
    row), with the days since the previous step: (rental_id, step, status,
    recorded_at, days_since_previous).  Re-delivered copies collapse first.
    The window per rental holds only that rental's few rows."""
    from pyspark.sql import Window
    ledger = _ledger(spark, base_dir)
    rows = (ledger.select("rental_id", "entry_id", "recorded_at",
                          L.normalized_status("status").alias("status"),
                          L.status_rank("status").alias("rank"))
            .filter(F.col("rank").isNotNull()).distinct())
    w = Window.partitionBy("rental_id").orderBy("rank", "recorded_at", "entry_id")
    prev = F.lag("recorded_at").over(w)
    return rows.select(
        "rental_id", F.row_number().over(w).cast("int").alias("step"), "status", "recorded_at",
        F.datediff(F.to_date("recorded_at"), F.to_date(prev)).cast("int").alias("days_since_previous"))
