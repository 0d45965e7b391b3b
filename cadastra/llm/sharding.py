"""Sharding a corpus with a K-d tree over the metadata of its documents.

The tree starts with one cell that holds everything.  Each cell that still
stands for several shards is cut at a weighted median along its widest
dimension, so that both sides get bytes in proportion to their shards, until
every leaf is one shard of the target size.  Documents that are alike in
language, source, length and age thus end up together.

Equal texts form a group that moves as one point.  Large groups (a good part
of a shard) are placed first, each whole in the shard with the most room, and
the tree deals out what is left by the room of its shards.  Only a group that
fits in no shard is dealt out in parts.  A level of the tree
takes two passes over the points: bytes are summed in the bins of every
dimension, for all cells at once, and only these sums reach the driver.  The
bin that holds the median is cut by a hash of the text, in a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.documents import read_documents, settled

#: Bytes counted for each document besides its text.
ROW_BYTES = 8

#: Bins of a dimension; a cell sends at most so many sums for each dimension to the driver.
BINS = 1_000

#: A group of equal texts is placed before the tree is grown from this part of a shard on, so there are at most 16 for each shard.
LARGEST_PART = 1 / 16

#: Documents of a shard numbered together, on average.
NUMBERED_TOGETHER = 10_000

DIMENSIONS = ("lang", "source", "length", "id")


@dataclass
class Cell:
    """A cell of the tree: its first shard, how many it stands for, and where it is cut.

    Points with a bin below ``bin`` lie on the first side, and so does the
    ``part`` of that bin whose texts have the lowest hashes.
    """

    first: int
    shards: int
    dimension: str | None = None
    bin: int = 0
    part: float = 0.0
    sides: list["Cell"] = field(default_factory=list)


def name_positions(rows: DataFrame, name: str) -> DataFrame:
    """Where each value of a name column lies from 0 to 1, in order of the names and by their bytes; null comes last."""
    order = Window.orderBy(F.col(name).asc_nulls_last())
    sized = rows.groupBy(name).agg(F.sum("size").cast("double").alias("bytes"))
    middle = F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes") / 2
    return sized.select(F.col(name).alias(f"{name}_value"), (middle / F.sum("bytes").over(Window.partitionBy())).alias(f"{name}_at"))


def place_large_groups(sizes: dict[int, int], shards: int, share: float, limit: float, part: int) -> tuple[list[tuple], list[float]]:
    """Where large groups go: rows (group, parts, shard), and the room that is left in each shard.

    The largest come first.  A group goes whole to the emptiest shard unless
    that would hold more than ``limit`` then; in this case it has no shard and
    is dealt out in parts of at most ``part`` bytes.
    """
    filled, rows = [0] * shards, []
    for group, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        emptiest = min(range(shards), key=filled.__getitem__)
        if filled[emptiest] + size <= limit:
            filled[emptiest] += size
            rows.append((group, 1, emptiest))
        else:
            rows.append((group, -(-size // part), None))
    return rows, [max(share - size, 0.0) for size in filled]


def cut_cells(points: DataFrame, cells: list[Cell], room: list[float]) -> None:
    """Cut every cell at the weighted median of its widest dimension, in proportion to the room of the shards on both sides."""
    bins = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("bin")) for d in DIMENSIONS]))
    sums = points.select("cell", "bytes", bins.alias("at")).groupBy("cell", "at.dimension", "at.bin").agg(F.sum("bytes").alias("bytes"))
    filled: dict[int, dict[str, dict[int, int]]] = {}
    for r in sums.where(F.col("cell").isin([c.first for c in cells])).collect():
        filled.setdefault(r.cell, {}).setdefault(r.dimension, {})[r.bin] = r.bytes
    wanted: dict[int, tuple[Cell, float]] = {}
    for cell in cells:
        if cell.first not in filled:
            continue
        by_bin = filled[cell.first]
        cell.dimension = max(DIMENSIONS, key=lambda d: max(by_bin[d]) - min(by_bin[d]))
        middle, end = cell.first + cell.shards // 2, cell.first + cell.shards
        missing = sum(by_bin[cell.dimension].values()) * sum(room[cell.first:middle]) / (sum(room[cell.first:end]) or 1.0)
        for cell.bin, size in sorted(by_bin[cell.dimension].items()):
            if size >= missing:
                break
            missing -= size
        wanted[cell.first] = (cell, missing)
    if not wanted:
        return
    slice_of = F.coalesce(*[F.when((F.col("cell") == c.first) & (F.col(c.dimension) == c.bin), F.floor(hash_share(c) * BINS))
                            for c, _ in wanted.values()])
    narrow = points.select("cell", "bytes", slice_of.alias("slice")).where("slice IS NOT NULL")
    slices: dict[int, list] = {}
    for r in narrow.groupBy("cell", "slice").agg(F.sum("bytes").alias("bytes")).collect():
        slices.setdefault(r.cell, []).append((r.slice, r.bytes))
    for first, (cell, missing) in wanted.items():
        for number, size in sorted(slices[first]):
            if size / 2 >= missing:
                break
            missing -= size
            cell.part = (number + 1) / BINS


def grow_tree(points: DataFrame, room: list[float]) -> Cell:
    """Cut level by level until each leaf is one shard; ``room`` has the bytes that each shard can still take."""
    root = Cell(0, len(room))
    level = [root]
    while level := [c for c in level if c.shards > 1]:
        cut_cells(points.withColumn("cell", leaf_of(root)), level, room)
        for cell in level:
            half = cell.shards // 2
            cell.sides = [Cell(cell.first, half), Cell(cell.first + half, cell.shards - half)]
        level = [side for cell in level for side in cell.sides]
    return root


def hash_share(cell: Cell) -> Column:
    """A hash of the text from 0 to 1, mixed anew for each cell so that a side can be dealt evenly again."""
    return F.pmod(F.xxhash64("group", "part", F.lit(cell.first), F.lit(cell.shards)), F.lit(2 ** 40)) / F.lit(2.0 ** 40)


def leaf_of(cell: Cell) -> Column:
    """The leaf (by its first shard) that a point falls into, as nested conditions."""
    if cell.dimension is None:
        return F.lit(cell.first)
    first = (F.col(cell.dimension) < cell.bin) | ((F.col(cell.dimension) == cell.bin) & (hash_share(cell) < cell.part))
    return F.when(first, leaf_of(cell.sides[0])).otherwise(leaf_of(cell.sides[1])) if cell.sides else F.lit(cell.first)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard of every document: doc_id, size, text_crc32, shard, slot.

    Shards are numbered from 0 and hold nearly the same bytes; equal texts
    share a shard unless they fit in none together.  ``slot`` numbers the documents of a shard from 0 without gaps.  ``size`` is the
    text's UTF-8 length plus 8; a null text has no bytes and the checksum 0.
    Every row gives one row, also rows that repeat an id.  A null lang,
    source or id lies at an end of its dimension.  An empty table gives an
    empty result.  Only doc_id, text, lang and source are read; other columns
    may have any name.
    """
    text = F.col("text")
    rows = settled(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(F.encode(text, "UTF-8")), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64(text, F.length(text)).alias("group"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
        F.xxhash64("doc_id", "text", "source").alias("mark")))
    totals = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.coalesce(F.min("doc_id"), F.lit(0)).alias("low"),
                      F.coalesce(F.max("doc_id"), F.lit(0)).alias("high"), F.coalesce(F.max("size"), F.lit(1)).alias("longest"),
                      F.count("*").alias("n")).first()
    share = totals.bytes / shards
    largest = max(1, int(share * LARGEST_PART))
    sizes = rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > largest).collect()
    placed_first, room = place_large_groups({r["group"]: r["bytes"] for r in sizes}, shards, share, max(share, totals.longest), largest)
    large = docs.sparkSession.createDataFrame(placed_first, "large_group BIGINT, parts BIGINT, whole_in INT")
    spread = (rows.join(F.broadcast(large), F.col("group") == F.col("large_group"), "left")
              .withColumn("part", F.coalesce(F.pmod(F.col("mark"), F.col("parts")), F.lit(0))).drop("large_group", "parts"))
    whole, parted = spread.where("whole_in IS NOT NULL"), spread.where("whole_in IS NULL")
    grouped = parted.groupBy("group", "part").agg(F.sum("size").alias("bytes"), F.min(F.struct("doc_id", "source", "lang", "size")).alias("least"))
    langs, sources = name_positions(rows, "lang"), name_positions(rows, "source")
    binned = [F.floor(F.col("lang_at") * BINS).alias("lang"), F.floor(F.col("source_at") * BINS).alias("source"),
              F.floor(F.log("least.size") / F.log(F.lit(float(totals.longest + 1))) * BINS).alias("length"),
              F.coalesce(F.floor((F.col("least.doc_id") - totals.low) / F.lit(float(totals.high - totals.low + 1)) * BINS), F.lit(0)).alias("id")]
    points = settled(grouped.join(langs, F.col("least.lang").eqNullSafe(F.col("lang_value")))
                 .join(sources, F.col("least.source").eqNullSafe(F.col("source_value"))).select("group", "part", "bytes", *binned))
    tree = grow_tree(points, room)
    placed = points.select(F.col("group").alias("of"), F.col("part").alias("of_part"), leaf_of(tree).cast("int").alias("shard"))
    dealt = parted.join(placed, (F.col("group") == F.col("of")) & (F.col("part") == F.col("of_part")))
    columns = ["doc_id", "size", "text_crc32", "mark"]
    everything = dealt.select(*columns, "shard").union(whole.select(*columns, F.col("whole_in").alias("shard")))
    return number_slots(everything, max(1, totals.n // shards // NUMBERED_TOGETHER))


def number_slots(dealt: DataFrame, blocks: int) -> DataFrame:
    """Number the documents of each shard from 0: blocks of a shard are counted, then numbered on their own."""
    blocked = dealt.withColumn("block", F.pmod(F.col("mark"), F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocked.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        F.col("shard").alias("of"), F.col("block").alias("of_block"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "mark")
    return blocked.join(counts, (F.col("shard") == F.col("of")) & (F.col("block") == F.col("of_block"))).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(inside) - 1).cast("long").alias("slot"))


def shard_report(spark: SparkSession, area: str, shards: int = 24) -> DataFrame:
    """All documents in shards of nearly equal bytes; shards would have to be dealt anew for another number of them."""
    return shard_documents(read_documents(spark, area), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
