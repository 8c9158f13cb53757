"""Reading the raw input tables and the declared layouts of the rental schema."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RENTER_COLUMNS = ["customer_id", "customer_name", "gender", "segment", "country",
                  "city", "state", "age", "phone", "email"]
RENTER_VALUE_COLUMNS = RENTER_COLUMNS[1:]

CATALOG_COLUMNS = ["movie_id", "title", "year", "rating", "runtime", "genre", "released",
                   "director", "imdbrating", "imdbvotes", "plot", "fullplot", "language",
                   "country", "awards", "lastupdated", "type"]

LEDGER_COLUMNS = ["entry_id", "rental_id", "customer_id", "movie_id", "rental_date",
                  "due_date", "return_date", "status", "recorded_at"]

RENTAL_COLUMNS = ["rental_id", "customer_id", "movie_id", "rental_date", "due_date",
                  "return_date", "status"]

# The allowed rental statuses and the column default of the declared rental table.
RENTAL_STATUSES = ["rented", "returned", "late", "lost"]
RENTAL_STATUS_DEFAULT = "rented"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str = "restrict"  # or "cascade"


@dataclass(frozen=True)
class TableSpec:
    """Declared layout of a table: columns, keys and the constraints that a
    Parquet table cannot enforce by itself, checked by ``operators.constraints``."""
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    lengths: dict = field(default_factory=dict)
    domains: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)
    serial: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CUSTOMER = TableSpec(
    name="customer",
    schema=_schema(("customer_id", T.LongType()), ("customer_name", T.StringType()),
                   ("gender", T.StringType()), ("age", T.IntegerType()),
                   ("phone", T.StringType()), ("email", T.StringType())),
    primary_key=("customer_id",), unique=(("email",),), not_null=("customer_name",),
    lengths={"customer_name": 100, "gender": 10, "phone": 20, "email": 100},
    serial="customer_id",
)

MOVIE = TableSpec(
    name="movie",
    schema=_schema(("movie_id", T.LongType()), ("title", T.StringType()), ("year", T.IntegerType()),
                   ("rating", T.StringType()), ("runtime", T.StringType()),
                   ("release_date", T.DateType())),
    primary_key=("movie_id",), not_null=("title",), lengths={"title": 255}, serial="movie_id",
)

GENRE = TableSpec(
    name="genre",
    schema=_schema(("genre_id", T.IntegerType()), ("genre_name", T.StringType())),
    primary_key=("genre_id",), unique=(("genre_name",),), not_null=("genre_name",),
    lengths={"genre_name": 50}, serial="genre_id",
)

DIRECTOR = TableSpec(
    name="director",
    schema=_schema(("director_id", T.IntegerType()), ("director_name", T.StringType())),
    primary_key=("director_id",), not_null=("director_name",),
    lengths={"director_name": 100}, serial="director_id",
)

MOVIE_RENTAL = TableSpec(
    name="movie_rental",
    schema=_schema(("rental_id", T.LongType()), ("customer_id", T.LongType()),
                   ("movie_id", T.LongType()), ("rental_date", T.DateType()),
                   ("due_date", T.DateType()), ("return_date", T.DateType()),
                   ("status", T.StringType())),
    primary_key=("rental_id",),
    not_null=("customer_id", "movie_id", "rental_date", "due_date"),
    foreign_keys=(ForeignKey(("customer_id",), "customer", ("customer_id",)),
                  ForeignKey(("movie_id",), "movie", ("movie_id",))),
    lengths={"status": 20},
    domains={"status": RENTAL_STATUSES},
    defaults={"status": RENTAL_STATUS_DEFAULT},
    serial="rental_id",
)

MOVIE_GENRE = TableSpec(
    name="movie_genre",
    schema=_schema(("movie_id", T.LongType()), ("genre_id", T.IntegerType())),
    primary_key=("movie_id", "genre_id"),
    foreign_keys=(ForeignKey(("movie_id",), "movie", ("movie_id",), "cascade"),
                  ForeignKey(("genre_id",), "genre", ("genre_id",), "cascade")),
)

MOVIE_DIRECTOR = TableSpec(
    name="movie_director",
    schema=_schema(("movie_id", T.LongType()), ("director_id", T.IntegerType())),
    primary_key=("movie_id", "director_id"),
    foreign_keys=(ForeignKey(("movie_id",), "movie", ("movie_id",), "cascade"),
                  ForeignKey(("director_id",), "director", ("director_id",), "cascade")),
)

AUDIT_LOG = TableSpec(
    name="customer_audit_log",
    schema=_schema(("log_id", T.LongType()), ("operation", T.StringType()),
                   ("old_data", T.StringType()), ("new_data", T.StringType()),
                   ("date_time", T.TimestampNTZType())),
    primary_key=("log_id",), serial="log_id",
)

RENTAL_SCHEMA = {s.name: s for s in (CUSTOMER, MOVIE, GENRE, DIRECTOR, MOVIE_RENTAL,
                                     MOVIE_GENRE, MOVIE_DIRECTOR)}
