"""Mixing the sources of a corpus to target weights.

Documents are taken by Efraimidis-Spirakis sampling: each gets an exponential
key, divided by its quality weight, and a source gives its documents in the
order of their keys until its budget of words is used up, so that better
documents tend to come first.  A budget above the size of its source takes
whole epochs first; only the rest is sampled.

The random number of a document comes from its id and the seed, so a rerun
takes the same documents.  A source may hold most of the corpus: its keys are
first cut into ranges, the ranges are summed, and only documents of the same
range are put in order together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.documents import read_documents

#: Weights of the sources in code-point order of their names, repeating; a source without name comes last.
CYCLE = (5.0, 2.0, 1.0)

#: A source is repeated at most so many times.
MOST_EPOCHS = 3.0

#: Documents in a range of keys, on average.
RANGE_ROWS = 2_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the part of the characters that are neither digits nor ASCII symbols."""
    marks = "0123456789#*$%&|<>{}[]()=+_~^@/\\"
    kept = F.try_divide(F.length(F.translate(text, marks, "")).cast("double"), F.length(text).cast("double"))
    return F.greatest(F.coalesce(kept, F.lit(0.1)), F.lit(0.1))


def source_targets(sizes: DataFrame, cycle: tuple[float, ...] = CYCLE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Words each source shall give: source, source_size, n_docs, target.

    ``sizes`` has one row a source.  Together the targets are the size of all
    sources, split by weight; no target is above ``most_epochs`` times the
    size of its source, and what it would have had beyond that goes to the
    others by weight, until none is above.  The sources that end at their
    limit are the ones with the lowest limit per weight, so one pass in that
    order finds them.
    """
    weights = F.element_at(F.array(*[F.lit(w) for w in cycle]),
                           ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle) + 1).cast("int"))
    limited = sizes.withColumn("weight", weights).withColumn("limit", F.col("source_size") * F.lit(most_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # the first source whose share stays below its limit fixes the words per weight for itself and all after it
    open_level = F.when(level * F.col("weight") <= F.col("limit"), level)
    final = F.first(open_level, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (limited.withColumn("level", final)
            .select("source", "source_size", "n_docs",
                    F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_sources(docs: DataFrame, seed: int = 7, cycle: tuple[float, ...] = CYCLE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """How much of each document the mix takes: doc_id, source, size, source_size, target, epochs, taken.

    ``epochs`` counts the complete copies that every document of the source
    gives, and ``taken`` the words of all copies.  In the last, sampled
    epoch the document that crosses the budget gives only the words that
    still fit, so each source meets its target.  Every input row gives one
    row; rows that repeat an id are documents of their own.  A null source
    is a source; a null or empty text has no words and is never sampled.
    Only doc_id, text and source are read; other columns may have any name.
    """
    key = (-F.log((F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2 ** 52)) + 0.5) / F.lit(2.0 ** 52)) / text_quality(F.col("text")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       word_count(F.col("text")).alias("size"), key.alias("key"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")), cycle, most_epochs)
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    ranged = (rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
              .withColumn("budget", F.round(budget).cast("long"))
              # 1 - exp(-key) spreads the keys evenly over 0 to 1
              .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("n_docs") / RANGE_ROWS)).cast("long")))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(F.col("source").alias("of"), F.col("range").alias("of_range"),
                            F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range")))
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    sampled = F.greatest(F.lit(0), F.least(F.col("size"), F.col("budget") - start))
    return placed.select("doc_id", "source", "size", "source_size", "target", "epochs",
                         (F.col("epochs") * F.col("size") + sampled).cast("long").alias("taken"))


def repeat_by_mixture(docs: DataFrame, seed: int = 7, cycle: tuple[float, ...] = CYCLE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is taken, whole; all columns stay.

    The document that crosses the budget of its source is taken whole if at
    least half of it fits.  Rows that share an id are taken equally often.
    """
    mixed = mix_sources(docs, seed, cycle, most_epochs)
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.greatest(F.col("size"), F.lit(1)) + 0.5)).otherwise(F.lit(0)).cast("int")
    taken = mixed.select(F.col("doc_id").alias("taken_id"), copies.alias("copies")).groupBy("taken_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    joined = docs.alias("docs").join(taken.alias("taken"), F.col("docs.doc_id").eqNullSafe(F.col("taken.taken_id")))
    return joined.select("docs.*", F.explode(F.sequence(F.lit(1), F.col("taken.copies"))).alias("__copy")).drop("__copy")


def mixture_report(spark: SparkSession, area: str) -> DataFrame:
    """Words that the mix takes of every document, with the size and target of its source."""
    return mix_sources(read_documents(spark, area)).select("doc_id", "size", "source_size", "target", "taken")
