"""Deal documents into shards of equal row counts that keep linked documents together.

Linked groups start side by side: groups of one size are dealt evenly, and
the few left over follow each other, so that only a shard's end divides a
group. Round by round, the documents of a divided group then move to a shard
that holds others of it: into free places, or in exchange for whole groups of
the same number of rows. Documents without links do not care where they lie,
so they fill the places left over.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.llm.numbering import number_rows
from dayfold.session import checkpoint_dir

SHARDS = 24
# A group with at least this share of all rows is joined by broadcast; there are at most 1 / HOT_SHARE.
HOT_SHARE = 0.001


def _even(total: int, shards: int) -> list[int]:
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def _side_by_side(groups: DataFrame, shards: int) -> DataFrame:
    """First ``parts`` of the groups (``group``, ``size``): how many of a group's rows (``n``) lie in a ``shard``.

    Every shard gets as many groups of each size as the others. At most
    ``shards - 1`` groups of a size are left over; they lie end to end, the
    largest first, and are cut where a shard's share ends.
    """
    groups = number_rows(groups, ["size"], ["group"], "_n").checkpoint()
    # Different sizes number at most the square root of twice the rows, so one task can order them.
    sizes = groups.groupBy("size").agg((F.floor(F.count("*") / shards) * shards).alias("_even"), F.count("*").alias("_all"))
    before = Window.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_start", F.coalesce(F.sum((F.col("_all") - F.col("_even")) * F.col("size")).over(before), F.lit(0))).checkpoint()
    total, dealt = sizes.agg(F.sum(F.col("_all") * F.col("size")), F.sum(F.col("_even") * F.col("size"))).first()
    ends = list(accumulate(share - (dealt or 0) // shards for share in _even(total or 0, shards)))
    reach = F.array(*[F.struct(F.lit(shard).alias("shard"), F.lit(start).cast("long").alias("start"), F.lit(end).cast("long").alias("end"))
                      for shard, (start, end) in enumerate(zip([0, *ends], ends))])
    groups = groups.join(sizes, "size")
    whole = groups.where("_n < _even").select("group", (F.col("_n") % shards).cast("int").alias("shard"), F.col("size").alias("n"), "size")
    rest = (groups.where("_n >= _even").withColumn("_at", F.expr("_start + (_n - _even) * size"))
            .withColumn("_in", F.explode(reach))
            .withColumn("n", F.least(F.expr("_at + size"), "_in.end") - F.greatest("_at", "_in.start")))
    return whole.unionByName(rest.where("n > 0").select("group", "_in.shard", "n", "size"))


def _into_free_places(wishes: DataFrame, free: list[int]) -> list[tuple]:
    """Moves of divided groups' rows to the shard that joins most of them, as far as places are free."""
    open_shards = wishes.sparkSession.createDataFrame(list(enumerate(free)), "to int, free long").where("free > 0")
    # Fewer groups are divided than there are shards, so these rows are at most the square of the shards.
    found = wishes.join(F.broadcast(open_shards), "to").select("group", "shard", "to", "n", "there").collect()
    moves, target = [], {}
    joined = {(r["group"], r["to"]): r["there"] for r in found}
    for r in sorted(found, key=lambda r: (-r["there"], -r["n"], r["to"], r["shard"], str(r["group"]))):
        if target.setdefault(r["group"], r["to"]) != r["to"]:
            continue
        moved, there = min(r["n"], free[r["to"]]), joined[r["group"], r["to"]]
        # Leaving some behind pays only where more are met than left.
        if moved and there > r["n"] - moved:
            free[r["to"]] -= moved
            joined[r["group"], r["to"]] += moved
            moves.append((r["group"], r["shard"], r["to"], moved))
    return moves


def _exchanges(parts: DataFrame, wishes: DataFrame) -> list[tuple]:
    """Moves of divided groups' parts to full shards that send whole groups of as many rows back.

    A part may take a whole group of its own shard along, so that both together match a larger one.
    """
    whole = parts.where("n = size").groupBy("shard", "n").agg(F.min("group").alias("group")).checkpoint()
    along = whole.select("shard", F.col("n").alias("more"), F.col("group").alias("along"))
    taken = wishes.join(along, "shard").unionByName(
        wishes.withColumns({"more": F.lit(0).cast("long"), "along": F.lit(None).cast(parts.schema["group"].dataType)}))
    back = whole.select(F.col("shard").alias("to"), F.col("n").alias("rows"), F.col("group").alias("back"))
    found = (taken.withColumn("rows", F.col("n") + F.col("more")).join(back, ["to", "rows"])
             .groupBy("group", "shard", "to", "n", "there").agg(F.min(F.struct("more", "along", "rows", "back")).alias("with")).collect())
    moves, busy = [], set()
    for r in sorted(found, key=lambda r: (-r["n"] * r["there"], r["with"]["more"], r["to"], r["shard"], str(r["group"]))):
        along, back = r["with"]["along"], r["with"]["back"]
        if busy.isdisjoint({r["group"], along, back} - {None}):
            busy |= {r["group"], along, back} - {None}
            moves += [(r["group"], r["shard"], r["to"], r["n"]), (back, r["to"], r["shard"], r["with"]["rows"])]
            moves += [(along, r["shard"], r["to"], r["with"]["more"])] if along is not None else []
    return moves


def _propagate(parts: DataFrame, capacity: list[int]) -> DataFrame:
    """Move rows of divided groups towards each other until no move within the capacities joins more of them.

    Every move makes linked pairs meet and parts none, so the rounds end.
    """
    spark, kind = parts.sparkSession, parts.schema["group"].dataType.simpleString()
    parts = parts.checkpoint()
    while True:
        held = {r["shard"]: r["n"] for r in parts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        free = [places - held.get(shard, 0) for shard, places in enumerate(capacity)]
        divided = parts.where("n < size").select("group", "shard", "n")
        wishes = divided.join(divided.select("group", F.col("shard").alias("to"), F.col("n").alias("there")), "group").where("shard <> to").checkpoint()
        moves = [] if wishes.isEmpty() else _into_free_places(wishes, free) or _exchanges(parts, wishes)
        if not moves:
            return parts
        moved = F.broadcast(spark.createDataFrame(moves, f"group {kind}, shard int, to int, n long"))
        sizes = parts.join(moved.select("group").distinct(), "group", "left_semi").select("group", "size").distinct()
        changes = (moved.select("group", "shard", (-F.col("n")).alias("n")).unionByName(moved.select("group", F.col("to").alias("shard"), "n"))
                   .join(sizes, "group"))
        parts = (parts.unionByName(changes).groupBy("group", "shard", "size").agg(F.sum("n").alias("n"))
                 .where("n > 0").checkpoint())


def _place(rows: DataFrame, parts: DataFrame, total: int) -> DataFrame:
    """``row`` and ``shard`` of all rows whose group has ``parts``."""
    ends = (parts.withColumn("end", F.sum("n").over(Window.partitionBy("group").orderBy("shard")))
            .groupBy("group", "size").agg(F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("ends")))
    hot = F.broadcast(ends.where(F.col("size") >= total * HOT_SHARE))
    numbered = number_rows(rows, ["group"], ["row"], "_n")
    placed = numbered.join(hot, "group").unionByName(numbered.join(hot, "group", "left_anti").join(ends, "group"))
    return placed.select("row", F.expr("filter(ends, e -> e.end > _n)[0].shard").alias("shard"))


def _fill(rows: DataFrame, free: list[int], used: list[int]) -> DataFrame:
    """Send rows numbered in ``_n`` to the free places of the shards, in order."""
    ends = list(accumulate(free))
    shard = F.expr(f"size(filter(array({','.join(f'{end}L' for end in ends)}), end -> end <= _n))")
    first = F.array(*[F.lit(end - f - u) for end, f, u in zip(ends, free, used, strict=True)])
    return (rows.withColumn("shard", shard)
            .withColumn("slot", (F.col("_n") - F.element_at(first, F.col("shard") + 1)).cast("long")))


def shard_linked_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (its place there, from 0 without gaps) to every row.

    ``docs`` needs ``group``; rows of one group are linked, a null group links
    nothing. Other columns are kept, whatever their names, except that given
    columns ``shard`` and ``slot`` are replaced; long texts are better left out.
    The shards' row counts differ by at most one. A group is divided only where
    it is larger than a shard or no exchange of whole groups makes room for it.
    Every row gets a place, repeated rows and rows with a null ``doc_id`` included.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    docs = docs.select(F.struct(*docs.columns).alias("given"), "group", F.monotonically_increasing_id().alias("row")).checkpoint()
    total = docs.count()
    capacity = _even(total, shards)
    rows = docs.where("group IS NOT NULL").select("group", "row")
    shared = rows.groupBy("group").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    parts = _propagate(_side_by_side(shared, shards), capacity)
    linked = _place(rows, parts, total).checkpoint()
    held = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    used = [held.get(shard, 0) for shard in range(shards)]
    single = docs.select("row").join(linked, "row", "left_anti").checkpoint()
    filled = _fill(number_rows(single, [], ["row"], "_n"), [c - u for c, u in zip(capacity, used, strict=True)], used)
    placed = number_rows(linked, ["shard"], ["row"], "slot").select("row", "shard", "slot")
    return docs.join(placed.unionByName(filled.select("row", "shard", "slot")), "row").select("given.*", "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the folder's documents into 24 shards of equal counts; documents with equal texts are linked."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.sha2(data, 256).alias("group"))
    return shard_linked_rows(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
