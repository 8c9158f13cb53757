"""Properties over generated rows: export then import is the identity,
upserting twice equals upserting once, and numbering ignores partitioning."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tablewright.operators import mutate as M
from tablewright.operators.keys import dense_sequence
from tablewright.sources.csvfiles import export_csv, read_csv

from .conftest import rows_of

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",),
                                                           blacklist_characters="\x00"),
                                    max_size=30))


@SETTINGS
@given(values=st.lists(TEXT, min_size=1, max_size=20))
def test_export_import_identity(spark, values):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    df = spark.createDataFrame(list(enumerate(values)), schema)
    path = os.path.join(tempfile.mkdtemp(prefix="prop-"), "t.csv")
    export_csv(df, path)
    assert rows_of(read_csv(spark, path, schema)) == rows_of(df)


KEYS = st.one_of(st.none(), st.integers(0, 20))


@SETTINGS
@given(target=st.lists(st.tuples(st.integers(0, 20), TEXT), max_size=15,
                       unique_by=lambda t: t[0]),
       source=st.lists(st.tuples(KEYS, TEXT), max_size=15,
                       unique_by=lambda t: t[0] if t[0] is not None else object()))
def test_upsert_idempotent(spark, target, source):
    schema = "k bigint, v string"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame([x for x in source if x[0] is not None], schema)
    once = M.upsert(t, s, "k").table
    assert rows_of(M.upsert(once, s, "k").table) == rows_of(once)


@SETTINGS
@given(names=st.lists(st.text(min_size=1, max_size=5), min_size=1, max_size=40, unique=True),
       parts=st.integers(1, 7))
def test_numbering_ignores_partitioning(spark, names, parts):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = rows_of(dense_sequence(df.repartition(parts), ["name"], "n"))
    want = [(n, i + 1) for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))]
    assert sorted(got) == sorted(want)
