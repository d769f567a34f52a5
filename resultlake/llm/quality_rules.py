"""Quality rules: plain text statistics and robust multivariate outliers.

Every document gets statistics of its whole text.  Three plain limits come
first (too few words, too much repetition).  The rest are judged together: per
language and source, a minimum-covariance-determinant (MCD) estimate gives the
centre and spread of the tidy majority, and a document whose transformed
statistics lie too far from it by Mahalanobis distance is rejected.  The number of
words is not among them: a long text is not a worse one.

Everything runs as DataFrame expressions.  The estimate is refined by
concentration steps, each two aggregations over the stored statistics: keep the
``support`` share of a group's documents nearest to the current centre, then
take mean and covariance of those.  Steps start from medians and median absolute
deviations rather than random subsets, so reruns agree.  Order statistics come
from counts on a fine grid, so no group is ever gathered into one task.

A document is judged by three estimates at once: of its source, its language and
the whole corpus.  The more documents a group has, the more its own estimate
counts, so small groups lean on larger ones and no verdict hangs on a group's
size passing a limit.

Defined cases: a null text has no words and fails the plain limits; null
languages and sources are groups like any other; equal rows get equal verdicts.
Word lengths count relative to the language's median, so that the whole corpus
can judge a rare language.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.llm.words import NOT_SPACE, words_of
from resultlake.session import stage

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("word_length", "symbols", "repeats")
# Smallest standard deviation of each feature: keeps estimates regular where most documents agree on a value.
FLOORS = (0.05, 0.1, 0.3)
D = len(FEATURES)
# Grid steps per unit for medians and distance ranks.
GRID = 256


def text_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` plus a struct column ``stats`` with the counts named in STATISTICS."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_SPACE))
    plain = rows.withColumns({"_words": words_of(text), "_lines": lines})
    size = F.size("_words")
    windows = F.transform(
        "_words", lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("at"))
    )
    # Sorted by hash, equal windows are neighbours.
    sorted_windows = plain.withColumn("_windows", F.sort_array(F.slice(windows, 1, F.greatest(size - 2, F.lit(0)))))
    repeated = F.filter(
        "_windows",
        lambda w, i: (w["h"] == F.get("_windows", i - 1)["h"]) | (w["h"] == F.get("_windows", i + 1)["h"]),
    )
    starts = sorted_windows.withColumn("_starts", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    # A window covers three words, less where the next repeated window begins earlier.
    covered = F.aggregate(
        F.transform("_starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    stats = F.struct(
        size.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )
    return starts.withColumn("stats", stats).drop("_words", "_lines", "_windows", "_starts")


def fails_limits(stats: Column) -> Column:
    """The plain limits: too few words, or too many of them in repeated passages."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def word_length(stats: Column) -> Column:
    """Logarithm of the mean word length."""
    return F.log(F.greatest(stats["word_chars"], F.lit(1)) / F.greatest(stats["n_words"], F.lit(1)))


def features(stats: Column, usual_length: Column) -> list[Column]:
    """Statistics on scales where tidy text is roughly normal, in the order of FEATURES.

    ``usual_length`` is the median ``word_length`` of the document's language.
    """
    n = F.greatest(stats["n_words"], F.lit(1)).cast("double")
    return [
        word_length(stats) - usual_length,
        F.log1p(20.0 * stats["n_symbols"] / n),
        F.log1p(5.0 * (stats["n_repeat_words"] / n + stats["n_dup_lines"] / n)),
    ]


def _chi2_quantile(p: float, d: int) -> float:
    """Wilson-Hilferty approximation of the chi-squared quantile."""
    return d * (1 - 2 / (9 * d) + NormalDist().inv_cdf(p) * (2 / (9 * d)) ** 0.5) ** 3


def _with_distance(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Rows with ``d2``, the squared Mahalanobis distance by their group's fit (null without one)."""
    joined = rows.join(fits, rows["group"].eqNullSafe(fits["of"]), "left")
    for i in range(D):  # forward substitution with the Cholesky factor
        rest = "".join(f" - l{i}{k} * z{k}" for k in range(i))
        joined = joined.withColumn(f"z{i}", F.expr(f"(x[{i}] - m{i}{rest}) / l{i}{i}"))
    d2 = F.expr(" + ".join(f"z{i} * z{i}" for i in range(D)))
    return joined.withColumn("d2", d2).drop(*fits.columns, *(f"z{i}" for i in range(D)))


def _factored(moments: DataFrame) -> DataFrame:
    """Cholesky factor of each group's covariance, its diagonal raised by the floors."""
    for j in range(D):
        floor = FLOORS[j] ** 2
        inner = "".join(f" - l{j}{k} * l{j}{k}" for k in range(j))
        moments = moments.withColumn(f"l{j}{j}", F.expr(f"sqrt(greatest(c{j}{j} + {floor}D{inner}, {floor / 4}D))"))
        moments = moments.withColumns({
            f"l{i}{j}": F.expr(f"(c{i}{j}{''.join(f' - l{i}{k} * l{j}{k}' for k in range(j))}) / l{j}{j}") for i in range(j + 1, D)
        })
    return moments.select("of", *(f"m{i}" for i in range(D)), *(f"l{i}{j}" for i in range(D) for j in range(i + 1)))


def _grid_quantile(rows: DataFrame, keys: list[str], value: Column, share: float) -> DataFrame:
    """The quantile of ``value`` per key from counts of grid cells, so that hot keys are summed before they meet."""
    cells = rows.groupBy(*keys, F.round(value * GRID).alias("cell")).agg(F.count("*").alias("n"))
    return cells.groupBy(*keys).agg((F.percentile("cell", F.lit(share), F.col("n")) / GRID).alias("q"))


def _first_fit(points: DataFrame) -> DataFrame:
    """Medians as centre and median absolute deviations as spread, without correlations."""
    long = points.select("group", F.posexplode("x").alias("i", "v"))
    centre = _grid_quantile(long, ["group", "i"], F.col("v"), 0.5).withColumnRenamed("q", "m")
    near = long.join(centre.select(F.col("group").alias("g2"), F.col("i").alias("i2"), "m"), F.col("group").eqNullSafe(F.col("g2")) & (F.col("i") == F.col("i2")))
    spread = _grid_quantile(near, ["group", "i", "m"], F.abs(F.col("v") - F.col("m")), 0.5)
    wide = spread.groupBy(F.col("group").alias("of")).agg(
        *(F.expr(f"max(m) FILTER (WHERE i = {i}) AS m{i}") for i in range(D)),
        *(F.expr(f"max(power(1.4826D * q, 2)) FILTER (WHERE i = {i}) AS c{i}{i}") for i in range(D)),
        *(F.expr(f"0D AS c{i}{j}") for i in range(D) for j in range(i)),
    )
    return _factored(wide)


def _concentrate(points: DataFrame, fits: DataFrame, support: float) -> DataFrame:
    """One concentration step: mean and covariance of each group's nearest ``support`` share."""
    far = F.log(F.col("d2") + 1e-6)
    placed = _with_distance(points, fits)
    cut = _grid_quantile(placed, ["group"], far, support).withColumnRenamed("group", "g2")
    near = placed.join(cut, F.col("group").eqNullSafe(F.col("g2"))).where(F.round(far * GRID) <= F.ceil(F.col("q") * GRID))
    moments = near.groupBy(F.col("group").alias("of")).agg(
        *(F.expr(f"avg(x[{i}]) AS m{i}") for i in range(D)),
        *(F.expr(f"covar_pop(x[{i}], x[{j}]) AS c{i}{j}") for i in range(D) for j in range(i + 1)),
    )
    return _factored(moments)


def robust_fits(points: DataFrame, support: float = 0.75, steps: int = 4) -> DataFrame:
    """MCD centre and Cholesky factor per group, scaled so that the median distance is the expected one.

    ``points`` has ``group`` and the feature array ``x``.  The determinant falls
    with every step and settles within a few.
    """
    fits = stage(_first_fit(points), "robust-fit")
    for _ in range(steps):
        fits = stage(_concentrate(points, fits, support), "robust-fit")
    middle = _grid_quantile(_with_distance(points, fits), ["group"], F.log(F.col("d2") + 1e-6), 0.5)
    scale = F.greatest(F.sqrt(F.exp("q") / _chi2_quantile(0.5, D)), F.lit(1.0))
    scaled = fits.join(middle.withColumnRenamed("group", "g2"), F.col("of").eqNullSafe(F.col("g2")))
    factors = [c for c in fits.columns if c.startswith("l")]
    return stage(scaled.withColumns({c: F.col(c) * scale for c in factors}).select(*fits.columns), "robust-fit")


def _by_level(sizes: DataFrame, half_weight: int) -> DataFrame:
    """Which estimates judge each ``(group, n)``, and their weights: rows (judged, of, weight).

    An estimate over ``half_weight`` documents takes half of the weight that those of smaller groups have left.
    """
    nothing = F.lit(None).cast("string")
    language, corpus = _group(F.col("group.lang"), nothing, "language"), _group(nothing, nothing, "corpus")
    of_language = sizes.groupBy(language.alias("of_language")).agg(F.sum("n").alias("in_language"))
    own, wider = F.col("n") / (F.col("n") + half_weight), F.col("in_language") / (F.col("in_language") + half_weight)
    return sizes.join(of_language, language.eqNullSafe(F.col("of_language"))).select(
        F.col("group").alias("judged"),
        F.inline(F.array(
            F.struct(F.col("group").alias("of"), own.alias("weight")),
            F.struct(F.col("of_language").alias("of"), ((1 - own) * wider).alias("weight")),
            F.struct(corpus.alias("of"), ((1 - own) * (1 - wider)).alias("weight")),
        )),
    )


def _blended(fits: str) -> Column:
    """Squared Mahalanobis distance of ``x`` over an array of weighted fits: one more than it is averaged as a geometric mean.

    So a source unlike the rest is judged by itself once it is large enough.
    """
    steps: list[str] = []
    for i in range(D):  # forward substitution with the Cholesky factor
        steps.append(f"((x[{i}] - f.m{i}{''.join(f' - f.l{i}{k} * {steps[k]}' for k in range(i))}) / f.l{i}{i})")
    d2 = " + ".join(f"power({z}, 2)" for z in steps)
    return F.expr(f"expm1(aggregate({fits}, 0D, (total, f) -> total + f.weight * log1p({d2})))")


def _group(language: Column, source: Column, level: str) -> Column:
    """Key of the documents judged together: those of one ``source``, one ``language`` or the whole ``corpus``."""
    return F.struct(language.alias("lang"), source.alias("source"), F.lit(level).alias("level"))


def judge(
    documents: DataFrame,
    keep: list[str] | None = None,
    text: str = "text",
    language: str = "lang",
    source: str = "source",
    support: float = 0.75,
    confidence: float = 0.99999,
    half_weight: int = 200,
) -> DataFrame:
    """One row per document: ``row`` (the input columns ``keep``, all by default), ``stats``, ``base_failed``,
    ``distance`` (null if all of its source and language fail the plain limits) and ``kept``.

    ``half_weight`` is the number of documents at which a group's own estimate
    counts half.  The input columns travel inside ``row``, so their names cannot clash with
    the verdict's.  ``confidence`` is the share of tidy documents that the
    distance limit would keep if their statistics were normal.
    """
    keep = documents.columns if keep is None else keep
    rows = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"),
        _group(F.col(language), F.col(source), "source").alias("group"),
        F.col(text).alias("_text"),
    )
    measured = text_statistics(rows, F.col("_text")).drop("_text")
    stored = stage(measured.withColumn("base_failed", fails_limits(F.col("stats"))), "text-statistics")
    tidy = stored.where(~F.col("base_failed"))
    lengths = tidy.select(F.col("group.lang").alias("of_lang"), word_length(F.col("stats")).alias("length"))
    usual = stage(_grid_quantile(lengths, ["of_lang"], F.col("length"), 0.5), "word-lengths")
    placed = (
        stored.join(usual, F.col("group.lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumn("x", F.array(*features(F.col("stats"), F.coalesce("q", F.lit(0.0)))))
        .drop("of_lang", "q")
    )
    levels = stage(_by_level(tidy.groupBy("group").agg(F.count("*").alias("n")), half_weight), "quality-levels")
    # Every document counts towards the estimates of its source, its language and the corpus.
    points = placed.where(~F.col("base_failed")).join(levels.withColumnRenamed("of", "level"), F.col("group").eqNullSafe(F.col("judged")))
    fits = robust_fits(stage(points.select(F.col("level").alias("group"), "x"), "quality-points"), support)
    weighted = levels.join(fits.withColumnRenamed("of", "level"), F.col("of").eqNullSafe(F.col("level"))).drop("of", "level")
    judges = weighted.groupBy("judged").agg(F.collect_list(F.struct(*(c for c in weighted.columns if c != "judged"))).alias("fits"))
    limit = _chi2_quantile(confidence, D)
    judged = placed.join(stage(judges, "quality-judges"), F.col("group").eqNullSafe(F.col("judged")), "left").withColumn("d2", _blended("fits"))
    return judged.select(
        "row",
        "stats",
        "base_failed",
        F.sqrt("d2").alias("distance"),
        (~F.col("base_failed") & (F.coalesce("d2", F.lit(0.0)) <= limit)).alias("kept"),
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    return judge(documents, keep=["doc_id"]).select("row.doc_id", "stats.*", "base_failed", "kept", "distance")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(documents).where("kept").select("row.*")
