"""The previous row of each row within its group, in a total order, without one task per group.

A window ``lag`` over ``partitionBy(group)`` sorts every group in one task,
so one parcel sold millions of times would be ordered by a single task.
Here the rows are sorted globally by (group, order) with a range
partitioning, whose sampled bounds split even one huge group over many
tasks.  The sorted rows are pinned with a reliable checkpoint (so their
partition numbers never change), the previous row is taken inside each
(partition, group) segment, and the first row of a segment is linked to the
last row of the nearest earlier non-empty partition when that row belongs to
the same group.  The linking table has one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators.cleaning import quoted
from cadastra.operators.pinning import pin


def previous_in_order(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str],
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``prev_<c>`` for every column in ``order`` and ``carry``: the values of the previous row.

    Rows of a group are ordered by ``order`` (ascending, a total order
    within the group); the first row of a group has null ``prev_`` columns.
    Rows whose group is null are kept with null ``prev_`` columns.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fields = list(order) + [c for c in carry if c not in order]
    keyed = df.where(quoted(group).isNotNull())
    pinned = (keyed.repartitionByRange(n, quoted(group), *[quoted(c) for c in order])
              .sortWithinPartitions(quoted(group), *[quoted(c) for c in order])
              .withColumn("__part", F.spark_partition_id()))
    pinned = pin(pinned)
    segment = Window.partitionBy("__part", quoted(group)).orderBy(*[quoted(c) for c in order])
    inner = pinned.select("*", *[F.lag(quoted(c)).over(segment).alias(f"prev_{c}") for c in fields],
                          F.row_number().over(segment).alias("__pos"))
    last = pinned.groupBy("__part").agg(
        F.max_by(F.struct(quoted(group).alias("g"), *[quoted(c) for c in fields]),
                 F.struct(quoted(group), *[quoted(c) for c in order])).alias("__last"),
        F.min(quoted(group)).alias("__first_group"))
    before = Window.orderBy("__part")
    links = last.select("__part", "__first_group", F.lag("__last").over(before).alias("__prev"))
    links = links.where(F.col("__prev.g") == F.col("__first_group")).select(
        "__part", F.col("__first_group").alias("__g"), *[F.col(f"__prev.{c}").alias(f"__link_{c}") for c in fields])
    joined = inner.join(links, (inner["__part"] == links["__part"]) & (quoted(group) == links["__g"])
                        & (inner["__pos"] == 1), "left")
    out = joined.select(*[inner[f"`{c}`"] for c in df.columns],
                        *[F.coalesce(inner[f"prev_{c}"], F.col(f"__link_{c}")).alias(f"prev_{c}") for c in fields])
    nulls = df.where(quoted(group).isNull()).select(
        *[quoted(c) for c in df.columns], *[F.lit(None).cast(df.schema[c].dataType).alias(f"prev_{c}") for c in fields])
    return out.unionByName(nulls)
