"""Quality rules: fixed limits, and a robust search for documents unlike the others of their kind.

Each text is reduced to a few statistics.  Fixed limits reject texts that are
very short or mostly repetition.  For the rest, the transformed statistics of
every language and source are described by a minimum-covariance-determinant
estimate: the mean and covariance of the most concentrated part of the
documents, found by concentration steps (estimate from a subset, measure all
distances, keep the nearest documents, repeat).  Equal texts count once in it.
Junk cannot pull this estimate towards itself as long as more than half of the
different texts are ordinary ones.  A document whose Mahalanobis distance from
its group is far beyond the usual is rejected.  Documents of a small source are
measured against their whole language, those of a rare language against the
whole corpus.

Everything is built-in DataFrame functions.  A group may hold most of the
corpus: its moments and distance limits are aggregates that combine partial
results, so no task ever holds a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.documents import read_documents, settled

SYMBOLS = "#*$%&|<>"
#: Fewer words fail, and so does a greater part (in hundredths) of words in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED = 50

#: Transformed statistics, each with the smallest spread that is taken seriously.  Statistics that are
#: nearly constant in a group (no symbols at all, say) would otherwise make any other value infinitely far.
#: That of the repeated lines lets a text fail by them alone when they are half of its lines and rare in its group; a
#: refrain in a short text passes.  Repeated words have a fixed limit of their own.
FEATURES = {"word_length": 0.08, "symbols": 0.08, "dup_lines": 0.12, "repeats": 0.3}

#: Part of a group's different texts that its estimate rests on, and concentration steps.  What is not in this
#: part may be junk, so it is just above one half.
CORE = 0.55
STEPS = 4

#: A source with fewer different texts is measured against its whole language, and a language with fewer against all texts.
LEAST_GROUP = 40

#: Squared distances are scaled so that their median is that of a chi-square with four degrees of
#: freedom; a document beyond this is rejected.  (1 in 10 million for normal data is 38.)
MEDIAN_CHI2 = 3.357
FARTHEST = 100.0


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the statistics of each whole text.

    Added: n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_lines (lines
    with a word) and n_repeat_words (words in windows of three words that
    occur at least twice).  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    staged = docs.withColumns({
        "__words": F.array_remove(F.split(spaced, " "), ""),
        "__lines": F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")})
    windows = F.transform(F.col("__words"), lambda word, i: F.xxhash64(word, F.get("__words", i + 1), F.get("__words", i + 2)))
    staged = staged.withColumns({
        "n_words": F.size("__words").cast("long"), "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.slice(windows, F.lit(1), F.greatest(F.size("__words") - 2, F.lit(0)))}).drop("__words", "__lines")
    # windows in the order of their hash: equal ones stand side by side
    ordered = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    staged = staged.withColumn("__ordered", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), ordered)).drop("__windows")
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    repeated = F.filter("__ordered", lambda w, k: same(w, F.get("__ordered", k - 1)) | same(w, F.get("__ordered", k + 1)))
    staged = staged.withColumn("__starts", F.transform(repeated, lambda w: w["i"])).drop("__ordered")
    covered = F.array_union(F.array_union("__starts", F.transform("__starts", lambda i: i + 1)), F.transform("__starts", lambda i: i + 2))
    return staged.withColumn("n_repeat_words", F.coalesce(F.when(F.col("__starts").isNotNull(), F.size(covered)), F.lit(0)).cast("long")).drop("__starts")


def transformed() -> dict[str, Column]:
    """The statistics as rates on scales where ordinary texts spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words), "symbols": F.sqrt(F.col("n_symbols") / words),
            "dup_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))), "repeats": F.sqrt(F.col("n_repeat_words") / words)}


def estimate(points: DataFrame) -> DataFrame:
    """Mean and triangular root of the covariance for each group (Cholesky, with the least spreads added)."""
    names = list(FEATURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    moments = points.groupBy("group").agg(*[F.avg(n).alias(f"mean_{n}") for n in names], *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs])
    for i, a in enumerate(names):
        for b in names[:i + 1]:
            rest = F.col(f"cov_{a}_{b}") + (F.lit(FEATURES[a] ** 2) if a == b else F.lit(0.0))
            for c in names[:names.index(b)]:
                rest = rest - F.col(f"root_{a}_{c}") * F.col(f"root_{b}_{c}")
            moments = moments.withColumn(f"root_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if a == b else rest / F.col(f"root_{b}_{b}"))
    return moments.select(F.col("group").alias("of"), *[f"mean_{n}" for n in names], *[f"root_{a}_{b}" for a, b in pairs])


def distances(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """``points`` with the squared Mahalanobis distance from their group's estimate."""
    joined, total = points.join(estimates, F.col("group") == F.col("of")), F.lit(0.0)
    for i, a in enumerate(FEATURES):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b in list(FEATURES)[:i]:
            rest = rest - F.col(f"root_{a}_{b}") * F.col(f"__{b}")
        joined = joined.withColumn(f"__{a}", rest / F.col(f"root_{a}_{a}"))
        total = total + F.col(f"__{a}") * F.col(f"__{a}")
    return joined.withColumn("distance", total).select(*points.columns, "distance")


def nearest(measured: DataFrame, part: float) -> DataFrame:
    """The nearest part of every group."""
    limits = measured.groupBy("group").agg(F.percentile_approx("distance", part, 1000).alias("limit")).withColumnRenamed("group", "of")
    return measured.join(limits, F.col("group") == F.col("of")).where(F.col("distance") <= F.col("limit"))


def robust_distances(points: DataFrame, texts: DataFrame) -> DataFrame:
    """``points`` with their scaled squared distance from the robust estimate of their group.

    Both tables have a column ``group`` and the columns of ``FEATURES``.  The
    estimates rest on ``texts``, which holds each different text of a group
    once.  The first subset holds the texts nearest to the medians of their
    group.
    """
    medians = texts.groupBy("group").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"mid_{n}") for n in FEATURES]).withColumnRenamed("group", "of")
    from_middle = sum((((F.col(n) - F.col(f"mid_{n}")) / F.lit(least)) ** 2 for n, least in FEATURES.items()), F.lit(0.0))
    measured = texts.join(medians, F.col("group") == F.col("of")).withColumn("distance", from_middle).select(*texts.columns, "distance")
    for _ in range(STEPS):
        estimates = settled(estimate(nearest(measured, CORE)))
        measured = distances(texts, estimates)
    middles = measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle")).withColumnRenamed("group", "of")
    scaled = F.col("distance") * MEDIAN_CHI2 / F.greatest(F.col("middle"), F.lit(1.0))
    return distances(points, estimates).join(middles, F.col("group") == F.col("of")).withColumn("distance", scaled).drop("of", "middle")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: doc_id, the statistics, base_failed, distance, kept.

    ``base_failed`` is true for texts with fewer than 50 words or with more
    than half of their words in repeated windows; these do not take part in
    the estimates.  ``distance`` is null for them, and for all documents when
    the whole corpus has too few different texts for an estimate; then nothing
    else is rejected.  Every row gives one row, also
    rows that repeat an id; a null lang or source is a group like any other,
    and a null text counts as empty and fails.  Only doc_id, text, lang and
    source are read; other columns may have any name.
    """
    return _judged(docs).drop("mark")


def row_mark() -> Column:
    """A hash that tells the rows of a documents table apart; repeated rows share it, and so does their verdict."""
    return F.xxhash64("doc_id", "text", F.lit("lang"), "lang", F.lit("source"), "source")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality rules reject; all columns stay, whatever their names.

    Rows with a null or empty text go.  Repeated rows stay or go together; an
    empty table stays empty.
    """
    rejected = _judged(docs).where(~F.col("kept")).select("mark").distinct()
    return docs.join(rejected, row_mark() == rejected["mark"], "left_anti")


def _judged(docs: DataFrame) -> DataFrame:
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row_mark().alias("mark"), F.xxhash64("text").alias("text_hash"),
                         F.xxhash64(F.lit("language"), "lang").alias("pool"), F.xxhash64("lang", F.lit("source"), "source").alias("kind"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    stats = settled(text_statistics(chosen).drop("text").withColumn("base_failed", failed).withColumns(transformed()))
    passed = stats.where(~F.col("base_failed"))
    # Words are longer in some languages than in others: only the difference from the language's median counts.
    lengths = passed.select("pool", "text_hash", "word_length").distinct().groupBy(F.col("pool").alias("of_pool"))
    usual = settled(lengths.agg(F.percentile_approx("word_length", 0.5, 1000).alias("usual_length")))
    passed = passed.join(usual, F.col("pool") == F.col("of_pool")).withColumn("word_length", F.col("word_length") - F.col("usual_length"))
    widening = F.array("kind", "pool", F.lit(0).cast("long"))
    texts = settled(passed.select(F.explode(widening).alias("group"), "text_hash", *FEATURES).distinct())
    large = texts.groupBy(F.col("group").alias("large")).agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_GROUP)
    options = passed.select("pool", "kind").distinct().select(F.col("kind").alias("of_kind"), F.posexplode(widening).alias("width", "option"))
    groups = settled(options.join(large, F.col("option") == F.col("large")).groupBy("of_kind").agg(F.min_by("option", "width").alias("group")))
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "mark"]
    placed = passed.join(groups, F.col("kind") == F.col("of_kind"), "left").select(*shown, "group", *FEATURES)
    measured = robust_distances(placed.where("group IS NOT NULL"), texts.join(groups.select("group").distinct(), "group", "left_semi"))
    rest = placed.where("group IS NULL").select(shown).unionByName(stats.where("base_failed").select(shown)).withColumn("distance", F.lit(None).cast("double"))
    return (measured.select(*shown, "distance").unionByName(rest.select(*shown, "distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= FARTHEST)))


def quality_report(spark: SparkSession, area: str) -> DataFrame:
    """Text statistics of all documents and whether the quality rules keep them."""
    return judge_documents(read_documents(spark, area))
