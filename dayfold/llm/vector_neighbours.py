"""Near-duplicate vectors from a neighbour graph refined by neighbours of neighbours.

Lists start with the best neighbours met in small cells of random projections.
Rounds of joins then compare each vector with its neighbours' neighbours and
keep the nearest, until the lists settle. A list full of near duplicates grows,
and cells also give a link between any two groups that their lists leave apart.
Links are counted exactly within each connected group. An audit against brute force on a
few vectors asks for more projections while links are missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.llm.components import connected_components
from dayfold.session import checkpoint_dir

LINK_COSINE = 0.95
# Neighbours below this cosine are not worth following.
LIST_COSINE = 0.75
LIST_LENGTH = 12
# Projections at first: this many, or more where a linked pair would otherwise never
# share a cell with a chance above MISSED_PAIRS.
PROJECTIONS = 12
MISSED_PAIRS = 1e-3
CELL_VECTORS = 64
LARGEST_CELL = 1024
# Lists compared by one task at a time.
TASK_LISTS = 256
# Refinement ends once a round renews no more than this share of all list entries.
SETTLED = 0.001
AUDITED_VECTORS = 64
LEAST_RECALL = 0.98
# Times that the projections may be doubled before missing links are an error.
MOST_DOUBLINGS = 5


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(size, -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit`` (array<double> of length one) of the rows that can have links."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch["embedding"].to_pylist():
                x = np.array([np.nan] if not value or None in value else value, np.float64)
                x = x / (np.abs(x).max() or np.nan)  # so that squares neither overflow nor vanish
                units.append(x / np.linalg.norm(x) if np.isfinite(x).all() else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(units, pa.list_(pa.float64()))],
                                             names=["vec_id", "unit"])

    return (vectors.select(F.col("vec_id").cast("long"), "embedding")
            .mapInArrow(scaled, "vec_id long, unit array<double>").where("unit IS NOT NULL AND vec_id IS NOT NULL"))


def _bits(total: int) -> int:
    """Hyperplanes of a projection that leave about CELL_VECTORS vectors in a cell."""
    return max(int(np.ceil(np.log2(max(total, 1) / CELL_VECTORS))), 0)


def projections_for(total: int) -> int:
    """Projections that bring nearly every linked pair among ``total`` vectors into one cell."""
    together = (1 - np.arccos(LINK_COSINE) / np.pi) ** _bits(total)
    return max(PROJECTIONS, int(np.ceil(np.log(MISSED_PAIRS) / np.log1p(-min(together, 0.999)))))


def _left_apart(cosine: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link of each pair of groups that are linked, but not by the given links ``a`` to ``b``."""
    group = np.arange(len(cosine))
    while True:
        lower = group.copy()
        np.minimum.at(lower, a, group[b])
        np.minimum.at(lower, b, group[a])
        lower = lower[lower]
        if (lower == group).all():
            break
        group = lower
    x, y = np.nonzero((cosine >= LINK_COSINE) & (group[:, None] < group))
    _, first = np.unique(group[x] * len(group) + group[y], return_index=True)
    return x[first], y[first]


def _first_lists(units: DataFrame, total: int, projections: range) -> DataFrame:
    """Edges to the best neighbours within each cell of each random projection."""
    bits = _bits(total)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["unit"]
            lengths = np.diff(x.offsets.to_numpy())
            flat, at = x.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)])
            cells = np.zeros((len(batch), len(projections)), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                values = np.stack([flat[at[i]:at[i + 1]] for i in rows])
                for k, projection in enumerate(projections):
                    planes = np.random.default_rng([projection, length]).normal(size=(length, bits))
                    code = (values @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    cells[rows, k] = (int(length) << 40) + code
            yield pa.RecordBatch.from_arrays([batch["vec_id"], x, pa.array(list(cells), pa.list_(pa.int64()))],
                                             names=["vec_id", "unit", "cells"])

    cells = units.mapInArrow(placed, "vec_id long, unit array<double>, cells array<long>").select(
        "vec_id", "unit", F.posexplode("cells").alias("projection", "cell"))
    crowded = (cells.groupBy("projection", "cell").agg(F.ceil(F.count("*") / LARGEST_CELL).alias("parts"))
               .where("parts > 1"))
    cells = (cells.join(F.broadcast(crowded) if bits < 12 else crowded, ["projection", "cell"], "left")
             .withColumn("part", F.coalesce(F.expr("pmod(xxhash64(vec_id, projection), parts)"), F.lit(0))))

    def nearest(group: pa.Table) -> pa.Table:
        ids, x = group["vec_id"].to_numpy(), _matrix(group["unit"], len(group))
        cosine = x @ x.T
        np.fill_diagonal(cosine, -1)
        kept = min(LIST_LENGTH, len(ids))
        best = np.argpartition(-cosine, kept - 1, axis=1)[:, :kept]
        rows = np.repeat(np.arange(len(ids)), kept)
        near = cosine[rows, best.ravel()]
        good = near >= LIST_COSINE
        a, b, linked = rows[good], best.ravel()[good], near[good] >= LINK_COSINE
        if kept == LIST_LENGTH and (near.reshape(-1, kept) >= LINK_COSINE).all(1).any():
            more = _left_apart(cosine, a[linked], b[linked])
            a, b = np.concatenate([a, more[0]]), np.concatenate([b, more[1]])
        return pa.table({"a": ids[a], "b": ids[b], "cosine": cosine[a, b]})

    return (cells.select("vec_id", "unit", "projection", "cell", "part").groupBy("projection", "cell", "part")
            .applyInArrow(nearest, "a long, b long, cosine double").distinct())


def _best(edges: DataFrame) -> DataFrame:
    """Cut the directed ``edges`` to every vector's list of its LIST_LENGTH nearest.

    A list full of links is saturated: it gets LIST_LENGTH more places, for the
    nearest vectors that are no links, so that it still leads out of its group.
    """
    own = Window.partitionBy("a")
    return (edges.withColumns({"_place": F.row_number().over(own.orderBy(F.desc("cosine"), "b")),
                               "_links": F.count_if(F.col("cosine") >= LINK_COSINE).over(own)})
            .where(f"_place <= {LIST_LENGTH} OR _links >= {LIST_LENGTH} AND _place > _links AND _place <= _links + {LIST_LENGTH}")
            .drop("_place", "_links"))


def _compared(lists: DataFrame, units: DataFrame, total: int) -> DataFrame:
    """Compare the members of every vector's list with each other.

    Pairs that met before are passed over, and so are pairs of links, since
    their common neighbour already connects them.
    """
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("a")
        _, start, length = np.unique(group["a"].to_numpy(), return_index=True, return_counts=True)
        row = np.repeat(np.arange(len(start)), length)
        place = np.arange(len(group)) - start[row]
        x = _matrix(group["unit"], len(group))
        shape = len(start), length.max()
        member, vectors = np.full(shape, -1, np.int64), np.zeros((*shape, x.shape[1]))
        linked, fresh = np.zeros(shape, bool), np.zeros(shape, bool)
        member[row, place], vectors[row, place] = group["b"].to_numpy(), x
        linked[row, place] = group["cosine"].to_numpy() >= LINK_COSINE
        fresh[row, place] = group["fresh"].to_numpy()
        cosine = vectors @ vectors.transpose(0, 2, 1)
        good = (cosine >= LIST_COSINE) & (member[:, :, None] < member[:, None, :]) & (member[:, :, None] >= 0)
        good &= (fresh[:, :, None] | fresh[:, None, :]) & ~(linked[:, :, None] & linked[:, None, :])
        i, j, k = np.nonzero(good)
        return pa.table({"a": member[i, j], "b": member[i, k], "cosine": cosine[i, j, k]})

    return (lists.join(units.select(F.col("vec_id").alias("b"), "unit"), "b")
            .withColumns({"task": F.pmod(F.xxhash64("a"), F.lit(total // TASK_LISTS + 1)), "length": F.size("unit")})
            .select("task", "length", "a", "b", "cosine", "fresh", "unit").groupBy("task", "length")
            .applyInArrow(compare, "a long, b long, cosine double"))


def _refined(edges: DataFrame, units: DataFrame, total: int) -> DataFrame:
    """Links among ``edges`` and all that neighbours of neighbours add to them.

    Each round improves the lists of nearest vectors, or is the last one.
    """
    links, lists = edges.where(f"cosine >= {LINK_COSINE}"), None
    while True:
        both = (edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
                .groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("fresh", F.lit(True)))
        if lists is not None:
            both = both.join(lists, ["a", "b"], "left_anti").unionByName(lists.withColumn("fresh", F.lit(False)))
        lists = _best(both).checkpoint()
        entries, fresh = lists.agg(F.count("*"), F.count_if("fresh")).first()
        if fresh <= SETTLED * entries:
            return links
        edges = _compared(lists, units, total).checkpoint()
        links = links.unionByName(edges.where(f"cosine >= {LINK_COSINE}"))


def _links(units: DataFrame, groups: DataFrame) -> DataFrame:
    """Number of links of every vector within its connected group, copies counted each."""
    members = units.join(groups.withColumnRenamed("id", "vec_id"), "vec_id")
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / LARGEST_CELL).alias("parts"))
    bins = groups.count() // LARGEST_CELL * 4 + 1
    members = (members.join(parts, "component").withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)"))
               .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
               .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
               .withColumn("task", F.expr(f"if(parts = 1, pmod(xxhash64(component), {bins}), xxhash64(component, low, high))")))

    def counted(group: pa.Table) -> pa.Table:
        ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
        component, part = group["component"].to_numpy(), group["part"].to_numpy()
        across = group["low"].to_numpy() != group["high"].to_numpy()
        links = np.zeros(len(ids), np.int64)
        order = np.argsort(component, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            x = _matrix(group["unit"].take(pa.array(rows)), len(rows))
            near = x @ x.T >= LINK_COSINE
            np.fill_diagonal(near, False)
            near &= (part[rows][:, None] != part[rows]) == across[rows][:, None]
            links[rows] = near @ copies[rows]
        return pa.table({"vec_id": ids, "links": links})

    return (members.select("task", "component", "part", "low", "high", "vec_id", "copies", "unit").groupBy("task")
            .applyInArrow(counted, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links")))


def audited_recall(units: DataFrame, links: DataFrame) -> float:
    """Share of its true links that ``links`` counts for a vector, on average over a few vectors.

    Vectors without links, with few and with many are sampled apart and compared
    with all others; the lowest of the three averages counts.
    """
    known = units.join(links, "vec_id", "left").withColumn("links", F.coalesce("links", F.lit(0)))
    asked = [r for kind in ("links = 0", f"links BETWEEN 1 AND {LIST_LENGTH}", f"links > {LIST_LENGTH}")
             for r in known.where(kind).orderBy(F.xxhash64("vec_id")).limit(AUDITED_VECTORS).collect()]
    by_length = {}
    for r in asked:
        by_length.setdefault(len(r["unit"]), []).append(r)
    by_length = {n: (np.array([r["vec_id"] for r in rows]), np.array([r["unit"] for r in rows])) for n, rows in by_length.items()}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = {n: np.zeros(len(ids), np.int64) for n, (ids, _) in by_length.items()}
        for batch in batches:
            lengths = np.diff(batch["unit"].offsets.to_numpy())
            for n, (ids, y) in by_length.items():
                rows = np.flatnonzero(lengths == n)
                if len(rows):
                    x = _matrix(batch["unit"].take(pa.array(rows)), len(rows))
                    # Rounding must not make a link of what the cells saw just below the limit.
                    near = (x @ y.T >= LINK_COSINE + 1e-9) & (batch["vec_id"].to_numpy()[rows][:, None] != ids)
                    true[n] += batch["copies"].to_numpy()[rows] @ near
        for n, (ids, _) in by_length.items():
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(true[n])], names=["vec_id", "n"])

    true = {r["vec_id"]: r["n"] for r in units.select("vec_id", "unit", "copies").mapInArrow(counted, "vec_id long, n long")
            .groupBy("vec_id").agg(F.sum("n").alias("n")).collect()}
    shares = {}
    for r in asked:
        if true[r["vec_id"]]:
            kind = (r["links"] > 0) + (r["links"] > LIST_LENGTH)
            shares.setdefault(kind, []).append(min(r["links"] / true[r["vec_id"]], 1.0))
    return min((float(np.mean(x)) for x in shares.values()), default=1.0)


def near_duplicate_groups(vectors: DataFrame) -> DataFrame:
    """Links of cosine 0.95 or more between ``vectors``, and the groups they connect.

    ``vectors`` needs ``vec_id`` (bigint) and ``embedding`` (array of numbers).
    Returns for every ``vec_id`` the number of other vectors linked to it
    (``n_links``), the smallest id reachable by links, itself included
    (``component_id``), and whether it is that one (``kept``). Vectors that are
    null, empty, zero or hold null or non-finite components have no links, nor
    do vectors of different lengths. Rows that repeat an id count as one vector,
    the first by value. Rows without an id are left out. Should an audit still miss
    links after many projections, the job ends with an error, not with part of them.
    """
    checkpoint_dir(vectors.sparkSession)
    given = unit_vectors(vectors).groupBy("vec_id").agg(F.min("unit").alias("unit")).checkpoint()
    units = given.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    total, edges, done = units.count(), None, 0
    wanted = projections_for(total)
    for _ in range(MOST_DOUBLINGS + 1):
        new = _first_lists(units.select("vec_id", "unit"), total, range(done, wanted))
        edges = _refined((new if edges is None else edges.unionByName(new)).checkpoint(), units, total)
        groups = connected_components(edges.select("a", "b")).checkpoint()
        links = _links(units, groups).checkpoint()
        if (recall := audited_recall(units, links)) >= LEAST_RECALL:
            break
        done, wanted = wanted, 2 * wanted
    else:
        raise RuntimeError(f"{done} projections find only {recall:.1%} of the links between near-duplicate vectors")
    heads = (units.join(groups, F.col("vec_id") == F.col("id"), "left").join(links, "vec_id", "left")
             .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    found = given.join(heads, "unit").select("vec_id", "n_links", "component_id")
    return (vectors.select(F.col("vec_id").cast("long")).where("vec_id IS NOT NULL").distinct()
            .join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding in the folder."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
