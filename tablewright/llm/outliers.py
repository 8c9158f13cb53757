"""Quality rules that learn what is usual: texts whose statistics lie far from those of
their language and source are rejected.  Everything runs as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import checkpoint_dir
from tablewright.tables import read_table

SPACE = "[ \\t-\\r]+"
STATISTICS = ("n_words", "word_chars", "n_repeat_words", "n_symbols", "n_dup_lines", "n_upper")
#: Words of a window whose repetition counts.
WINDOW = 5
#: Smallest spread assumed for each statistic: about what chance alone makes of a count in
#: short texts (one symbol or line more, or a five-word phrase used twice), so that one
#: which hardly varies in a group doesn't reject the first text that differs.  A text may
#: always be twice as long.  What texts really vary by comes from the covariances.
SPREAD = {"log_words": 0.7, "word_length": 0.05, "symbols": 0.007, "dup_lines": 0.007, "repeats": 0.035, "upper": 0.005}
#: Of six normal statistics, one text in a thousand lies farther out: the root of the
#: chi-square distribution's 99.9 % quantile.
LIMIT = 4.74


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from each window's hash."""
    def count(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeated(pairs: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(pairs, i)["w"] == x["w"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
            .otherwise(let(let(pairs, repeated), count)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with statistics of each whole text: n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in five-word windows that occur again), n_upper.  Null has no
    words.  Columns of those names are replaced."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    windows = lambda h: F.when(F.size(h) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW))))
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    counted = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: let(windows(h), _covered)).alias("n_repeat_words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_upper")))
    # A generator is never merged with what reads its columns, which would repeat the work.
    return docs.select(*(c for c in docs.columns if c not in STATISTICS), F.inline(F.array(counted)))


def _vector() -> dict[str, Column]:
    """The statistics as they are compared: logarithms and shares, drawn towards usual
    values in short texts, whose shares say little."""
    share = lambda a, b, usual=0.0, weight=50: (F.col(a) + usual * weight) / (F.col(b) + weight)
    return {"log_words": F.log1p("n_words"), "word_length": share("word_chars", "n_words", 5.5, 100),
            "symbols": share("n_symbols", "word_chars"), "dup_lines": share("n_dup_lines", "n_words"),
            "repeats": share("n_repeat_words", "n_words"), "upper": share("n_upper", "word_chars", 0.02, 200)}


def _pairs(names: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the centre m_<name>, by forward substitution in
    the covariances' triangular factor l_<name>_<name>."""
    solved: dict[str, Column] = {}
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}") - sum((F.col(f"l_{a}_{b}") * solved[b] for b in names[:i]), F.lit(0.0))
        solved[a] = rest / F.col(f"l_{a}_{a}")
    return sum((z * z for z in solved.values()), F.lit(0.0))


def _start(rows: DataFrame, names: list[str]) -> DataFrame:
    """Centre and factor of each group from medians and quartiles alone."""
    quartiles = rows.groupBy("group").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in names))
    return quartiles.select(
        "group", *(F.col(x)[1].alias(f"m_{x}") for x in names),
        *((F.hypot((F.col(a)[2] - F.col(a)[0]) / 1.35, F.lit(SPREAD[a])) if a == b else F.lit(0.0)).alias(f"l_{a}_{b}")
          for a, b in _pairs(names)))


def _concentrate(rows: DataFrame, fit: DataFrame, names: list[str], share: float, prior: int) -> DataFrame:
    """Centre and factor from the ``share`` of each group that lies nearest under ``fit``.

    Groups lean on the covariances within all groups as if ``prior`` more rows had them,
    so that small ones are judged too."""
    rows = rows.join(fit, "group").select("group", *names, _distance(names).alias("d"))
    near = rows.groupBy("group").agg(F.percentile_approx("d", share).alias("limit"))
    sums = (rows.join(near, "group").where("d <= limit").groupBy("group")
            .agg(F.count("*").alias("n"), *(F.sum(x).alias(f"m_{x}") for x in names),
                 *(F.sum(F.col(a) * F.col(b)).alias(f"c_{a}_{b}") for a, b in _pairs(names)))
            .select("group", "n", *((F.col(f"m_{x}") / F.col("n")).alias(f"m_{x}") for x in names),
                    *((F.col(f"c_{a}_{b}") - F.col(f"m_{a}") * F.col(f"m_{b}") / F.col("n")).alias(f"c_{a}_{b}") for a, b in _pairs(names)))
            .checkpoint())
    within = sums.agg(F.sum("n").alias("n"), *(F.sum(f"c_{a}_{b}").alias(f"c_{a}_{b}") for a, b in _pairs(names))).first()
    # The nearest three quarters of six normal statistics vary this much less than all.
    widen, out = 1.36, sums
    for a, b in _pairs(names):
        usual = within[f"c_{a}_{b}"] / within["n"] if within["n"] else 0.0
        value = (F.col(f"c_{a}_{b}") + prior * usual) / (F.col("n") + prior) * widen + (SPREAD[a] ** 2 if a == b else 0.0)
        done = names[:names.index(b)]
        value = value - sum((F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in done), F.lit(0.0))
        out = out.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(value, F.lit(1e-9))) if a == b else value / F.col(f"l_{b}_{b}"))
    return out.select("group", *(f"m_{x}" for x in names), *(f"l_{a}_{b}" for a, b in _pairs(names))).checkpoint()


def judge_statistics(docs: DataFrame, limit: float = LIMIT, steps: int = 3, share: float = 0.75, prior: int = 100) -> DataFrame:
    """``docs`` without text, with its statistics, ``distance`` and ``outlier``.

    For each language and source, the minimum covariance determinant is approached from
    the medians: again and again, the nearest ``share`` of the texts gives the centre and
    covariances that decide which are nearest.  Texts at a distance over ``limit``
    standard deviations are outliers.  Null languages and sources form groups like any
    other.  Only one row of numbers per text is shuffled, and a group is only ever
    aggregated or joined to one row, so its size doesn't matter."""
    checkpoint_dir(docs.sparkSession)
    vector = _vector()
    names = list(vector)
    key = F.to_json(F.struct("lang", "source"))
    rows = (with_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
            .withColumns(vector | {"group": key}).checkpoint())
    fit = _start(rows, names).checkpoint()
    for _ in range(steps):
        fit = _concentrate(rows, fit, names, share, prior)
    return (rows.join(fit, "group").withColumn("distance", F.sqrt(_distance(names))).withColumn("outlier", F.col("distance") > limit)
            .select(*(c for c in rows.columns if c != "group"), "distance", "outlier"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document, and whether it passes: at least ten words, at most a
    fifth of them in repeated windows, and no outlier in its language and source."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judge_statistics(read_table(spark, sf_dir, "documents")).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~F.col("outlier")).alias("kept"), "distance"))
