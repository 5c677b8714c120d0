"""Nearest neighbours of points in a DataFrame, exact or approximate, without all-pairs work.

Points are (id, vector) rows. The approximate search projects every point onto a
few seeded random unit directions, ranks the projections with distributed global
ranks, and takes the points ranked just before and after as candidates (an
equi-join on rank offsets, so every point gets the same bounded number of
candidates, however clustered the data). The k closest candidates are the answer.

The exact search packs distinct vectors into cells of similar size. A sample of
bounded size decides where the cells are cut; every vector is then put into its
cell. The closest vectors of its own cell give each vector a radius that is sure to
contain its k nearest points, so it only meets the cells whose bounding box that
radius reaches. Cells travel as packed blocks, and distances are worked out block by
block. Few far-off vectors make a cell reach almost all others, so the number of cells
grows with the square root of the points: then pairs of cells grow no faster than the
points. Ties in distance go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import checkpoint_dir
from churnwise.operators.ranking import global_row_number

#: A cell holds about this many times the square root of all distinct vectors.
CELL_SHARE = 4
#: Rows of a block whose distances are worked out at once, which bounds the memory of large cells.
ROWS_AT_ONCE = 512
#: At most about this many vectors decide where cells are cut, and at least so many for each cell.
MOST_SAMPLED = 100_000
SAMPLED_PER_CELL = 16

#: Packed columns of found neighbours: the searching vector's smallest id, the squared distance and the neighbour.
_TRIPLE = {"_seeds": np.int64, "_squares": np.float64, "_found": np.int64}


def _dot(vec: Column, direction: list[float]) -> Column:
    d = F.array(*[F.lit(float(x)) for x in direction])
    return F.aggregate(F.zip_with(vec, d, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def _distance(a: Column, b: Column) -> Column:
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(sq)


def _directions(dim: int, count: int, seed: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(count):
        v = rng.normal(size=dim)
        out.append((v / np.linalg.norm(v)).tolist())
    return out


def _projected(points: DataFrame, id_col: str, vec_col: str, directions: list[list[float]]) -> DataFrame:
    return points.select(
        F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"),
        F.array(*[_dot(F.col(vec_col), d) for d in directions]).alias("_proj"),
    )


def _rank_candidates(proj: DataFrame, n_dirs: int, window: int) -> DataFrame:
    """(id, candidate id) pairs: neighbours within ``window`` ranks along each direction."""
    long = proj.select("_id", F.posexplode("_proj").alias("_dir", "_p"))
    ranked = global_row_number(long, [F.asc("_dir"), F.asc("_p"), F.asc("_id")], "_r")
    offsets = [o for o in range(-window, window + 1) if o != 0]
    probes = ranked.select("_id", "_dir", F.explode(F.array(*[F.col("_r") + o for o in offsets])).alias("_r"))
    targets = ranked.select(F.col("_id").alias("_cand"), "_dir", "_r")
    pairs = probes.join(targets, ["_dir", "_r"]).select("_id", "_cand")
    return pairs.where(F.col("_id") != F.col("_cand")).distinct()


def _with_distances(pairs: DataFrame, proj: DataFrame) -> DataFrame:
    left = proj.select("_id", F.col("_vec").alias("_a"))
    right = proj.select(F.col("_id").alias("_cand"), F.col("_vec").alias("_b"))
    return pairs.join(left, "_id").join(right, "_cand").select(
        "_id", "_cand", _distance(F.col("_a"), F.col("_b")).alias("_dist")
    )


def _top_k(scored_pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("_id").orderBy(F.asc("_dist"), F.asc("_cand"))
    return scored_pairs.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)


def _rename(top: DataFrame) -> DataFrame:
    return top.select(
        F.col("_id").alias("id"), F.col("_cand").alias("neighbour_id"),
        F.col("_dist").alias("distance"), F.col("_rank").cast("int").alias("rank"),
    )


def approximate_knn(points: DataFrame, k: int, id_col: str = "id", vec_col: str = "vector",
                    directions: int = 8, window: int | None = None, seed: int = 42) -> DataFrame:
    """Approximate k nearest neighbours: the k closest of each point's rank-neighbour candidates.

    Returns ``id``, ``neighbour_id``, ``distance`` and ``rank`` (1 = closest).
    Work is bounded by points x directions x 2 x window candidates.
    """
    dim = len(points.select(vec_col).first()[0])
    dirs = _directions(dim, directions, seed)
    proj = _projected(points, id_col, vec_col, dirs).checkpoint(eager=True)
    cands = _rank_candidates(proj, len(dirs), window or k)
    return _rename(_top_k(_with_distances(cands, proj), k))


def _distinct_targets(points: DataFrame, copies: int) -> DataFrame:
    """Distinct vectors of (_id, _vec) rows with the smallest ids of up to ``copies`` of their points, in order.

    Each task keeps only that many copies before they are exchanged, so a vector
    shared by a huge number of rows does not overload one task.
    """
    order = Window.partitionBy("_vec").orderBy("_id")
    heads = points.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") <= copies)
    return heads.groupBy("_vec").agg(F.sort_array(F.collect_list("_id")).alias("_ids"))


def _matrix(vectors: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """A column of vectors as a matrix with one row each."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks] or [np.empty(0)]).reshape(-1, dim)


def plan_cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The coordinate and the value at which each inner node of a binary tree of cells is cut.

    Node i has the children 2i + 1 (up to the value) and 2i + 2 (above it).
    """
    axes, cuts = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
    parts = {0: sample}
    for node in range(len(axes)):
        part = parts.pop(node)
        if len(part) > 1:
            # The middle of the points decides, so that few outliers or rare flags don't use up the cuts.
            low, middle, high = np.quantile(part, [0.25, 0.5, 0.75], axis=0, method="lower")
            axis = np.lexsort((part.std(axis=0), high - low))[-1]
            values, cut = part[:, axis], middle[axis]
            if cut == values.max():  # most points share the highest value: cut just below it
                cut = values[values < cut].max(initial=-np.inf)
            axes[node], cuts[node] = axis, cut
        right = part[:, axes[node]] > cuts[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~right], part[right]
    return axes, cuts


def pack_cells(targets: DataFrame, dim: int, copies: int, seed: int = 42) -> DataFrame:
    """One row per cell of similar vectors: ``_cell``, its vectors and their ids, its bounding box and its ids' number.

    Vectors and ids (``copies`` a vector, filled up with -1 after ``_count`` ids) are packed as matrices.
    """
    n = targets.count()
    every = max(1, n // MOST_SAMPLED)
    sampled = targets.where(F.pmod(F.xxhash64(F.lit(seed), "_vec"), F.lit(every)) == 0).select("_vec").toArrow()
    sample = _matrix(sampled.column(0), dim)
    depth = max(0, math.ceil(math.log2(max(min(math.sqrt(n) / CELL_SHARE, len(sample) / SAMPLED_PER_CELL), 1))))
    axes, cuts = plan_cuts(sample, depth)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("_vec"), dim)
            node, row = np.zeros(len(x), np.int64), np.arange(len(x))
            for _ in range(depth):
                node = 2 * node + 1 + (x[row, axes[node]] > cuts[node])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node)], names=["_vec", "_ids", "_cell"])

    def pack(cell: pa.Table) -> pa.Table:
        x, ids = _matrix(cell.column("_vec"), dim), cell.column("_ids").combine_chunks()
        counts = ids.value_lengths().to_numpy(zero_copy_only=False)
        packed = np.full((len(x), copies), -1, np.int64)
        packed[np.arange(copies) < counts[:, None]] = ids.flatten().to_numpy(zero_copy_only=False)
        return pa.table({
            "_cell": cell.column("_cell").slice(0, 1), "_vectors": [x.tobytes()], "_members": [packed.tobytes()],
            "_counts": [counts.astype(np.int64).tobytes()], "_low": [x.min(axis=0)], "_high": [x.max(axis=0)],
            "_points": [int(counts.sum())],
        })

    cells = targets.select("_vec", "_ids").mapInArrow(assign, "_vec array<double>, _ids array<bigint>, _cell bigint")
    return cells.groupBy("_cell").applyInArrow(
        pack, "_cell bigint, _vectors binary, _members binary, _counts binary, "
        "_low array<double>, _high array<double>, _points bigint"
    ).checkpoint(eager=True)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` and ``b``, quick but with rounding errors."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def _sure_radius(x: np.ndarray, counts: np.ndarray, wanted: int, boxes: dict[str, np.ndarray]) -> np.ndarray:
    """For each vector of a cell, a squared radius that holds ``wanted`` points, itself included."""
    radius = np.full(len(x), np.inf)
    if counts.sum() >= wanted:
        # The closest vectors suffice, as each stands for at least one point.
        some = min(wanted, len(x)) - 1
        for at in range(0, len(x), ROWS_AT_ONCE):
            squares = _squares(x[at : at + ROWS_AT_ONCE], x)
            order = np.argpartition(squares, some, axis=1)[:, : some + 1]
            near = np.take_along_axis(squares, order, axis=1)
            by = np.argsort(near, axis=1)
            near, held = np.take_along_axis(near, by, axis=1), np.cumsum(counts[np.take_along_axis(order, by, axis=1)], axis=1)
            radius[at : at + ROWS_AT_ONCE] = near[np.arange(len(near)), (held >= wanted).argmax(axis=1)]
    elif boxes["points"].sum() >= wanted:
        # A small cell: whole other cells lie within the distance of their farthest corner.
        for i, v in enumerate(x):
            corner = (np.maximum(np.abs(v - boxes["low"]), np.abs(v - boxes["high"])) ** 2).sum(axis=1)
            order = np.argsort(corner)
            radius[i] = corner[order[(np.cumsum(boxes["points"][order]) >= wanted).argmax()]]
    return radius


def _slack(squares: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``squares`` widened by more than the rounding errors of distances from ``x``."""
    return squares * (1 + 1e-9) + 1e-12 * (1 + (x * x).sum(axis=1))


def reached_cells(cells: DataFrame, dim: int, wanted: int) -> DataFrame:
    """Each cell's vectors once for every cell that their radius reaches, packed.

    Returns ``_home``, ``_cell`` (the cell reached), and the ``_seeds`` (smallest ids), ``_from`` (vectors) and
    ``_radius`` (squared) of the vectors.
    """
    # The sample's size limits the number of cells, so their boxes are few.
    found = cells.select("_cell", "_low", "_high", "_points").toArrow()
    boxes = {"cell": found.column("_cell").to_numpy(), "points": found.column("_points").to_numpy(),
             "low": _matrix(found.column("_low"), dim), "high": _matrix(found.column("_high"), dim)}
    shared = cells.sparkSession.sparkContext.broadcast(boxes)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boxes = shared.value
        for batch in batches:
            for cell in batch.to_pylist():
                x = np.frombuffer(cell["_vectors"]).reshape(-1, dim)
                seeds = np.frombuffer(cell["_members"], np.int64).reshape(len(x), -1)[:, 0]
                radius = _slack(_sure_radius(x, np.frombuffer(cell["_counts"], np.int64), wanted, boxes), x)
                apart = np.maximum(np.maximum(boxes["low"] - cell["_high"], cell["_low"] - boxes["high"]), 0.0)
                close = np.flatnonzero((apart**2).sum(axis=1) <= radius.max())
                gap = np.zeros((len(x), len(close)))
                for low, high, v in zip(boxes["low"][close].T, boxes["high"][close].T, x.T):
                    gap += np.maximum(np.maximum(low - v[:, None], v[:, None] - high), 0.0) ** 2
                met = gap <= radius[:, None]
                hit = np.flatnonzero(met.any(axis=0))
                for at in range(0, len(hit), 100):
                    some = hit[at : at + 100]
                    rows = [np.flatnonzero(met[:, i]) for i in some]
                    yield pa.record_batch({
                        "_home": pa.array([cell["_cell"]] * len(some), pa.int64()), "_cell": boxes["cell"][close[some]],
                        "_seeds": [seeds[r].tobytes() for r in rows], "_from": [x[r].tobytes() for r in rows],
                        "_radius": [radius[r].tobytes() for r in rows],
                    })

    return cells.select("_cell", "_vectors", "_members", "_counts", "_low", "_high").mapInArrow(
        reach, "_home bigint, _cell bigint, _seeds binary, _from binary, _radius binary"
    )


def _closest(seeds: np.ndarray, squares: np.ndarray, ids: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
    """Of (seed, squared distance, id) triples the first ``wanted`` of each seed, in order."""
    order = np.lexsort((ids, squares, seeds))
    seeds, squares, ids = seeds[order], squares[order], ids[order]
    first = np.searchsorted(seeds, seeds)
    kept = np.arange(len(seeds)) - first < wanted
    return seeds[kept], squares[kept], ids[kept]


def _nearest_of_vectors(cells: DataFrame, dim: int, wanted: int) -> DataFrame:
    """Per distinct vector, named by its smallest id ``_seed``: its ``wanted`` nearest points as ``_near``, itself included."""

    def meet(visits: pa.Table, cell: pa.Table) -> pa.Table:
        """The nearest points of one cell for each block of vectors that reach it."""
        b = np.frombuffer(cell["_vectors"][0].as_py()).reshape(-1, dim)
        counts = np.frombuffer(cell["_counts"][0].as_py(), np.int64)
        members = np.frombuffer(cell["_members"][0].as_py(), np.int64).reshape(len(b), -1)
        rows = []
        for visit in visits.to_pylist():
            a, radius = np.frombuffer(visit["_from"]).reshape(-1, dim), np.frombuffer(visit["_radius"])
            seeds = np.frombuffer(visit["_seeds"], np.int64)
            for at in range(0, len(a), ROWS_AT_ONCE):
                some = slice(at, at + ROWS_AT_ONCE)
                i, j = np.nonzero(_squares(a[some], b) <= radius[some, None])
                if not len(i):
                    continue
                squares = np.zeros(len(i))
                for d in range(dim):
                    squares += (a[some][i, d] - b[j, d]) ** 2
                row, copy = np.nonzero(np.arange(members.shape[1]) < counts[j][:, None])
                found = _closest(seeds[some][i][row], squares[row], members[j[row], copy], wanted)
                rows.append({"_home": visit["_home"], **{n: v.tobytes() for n, v in zip(_TRIPLE, found)}})
        return pa.Table.from_pylist(rows, pa.schema([("_home", pa.int64()), *[(n, pa.binary()) for n in _TRIPLE]]))

    def merge(home: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b"".join(home.column(n).to_pylist()), t) for n, t in _TRIPLE.items()]
        seeds, squares, ids = _closest(*parts, wanted)
        first = np.flatnonzero(np.diff(seeds, prepend=seeds[0] - 1))
        near = pa.StructArray.from_arrays([pa.array(np.sqrt(squares)), pa.array(ids)], names=["distance", "id"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(seeds)), pa.int32()), near)
        return pa.table({"_seed": seeds[first], "_near": lists})

    visits = reached_cells(cells, dim, wanted).groupBy("_cell")
    blocks = cells.select("_cell", "_vectors", "_members", "_counts").groupBy("_cell")
    found = visits.cogroup(blocks).applyInArrow(meet, "_home bigint, " + ", ".join(f"{n} binary" for n in _TRIPLE))
    return found.groupBy("_home").applyInArrow(merge, "_seed bigint, _near array<struct<distance: double, id: bigint>>")


def exact_knn(points: DataFrame, k: int, id_col: str = "id", vec_col: str = "vector", seed: int = 42) -> DataFrame:
    """Exact k nearest other points of every point (ties to the smaller id).

    Returns ``id``, ``neighbour_id``, ``distance`` and ``rank`` (1 = closest).
    Identical points are searched once as a distinct vector carrying the ids of
    its first k + 1 copies, so many copies of one point cost no pairwise work.
    ``seed`` decides which vectors the cells are planned with; it does not change the result.
    """
    checkpoint_dir(points.sparkSession)
    dim = len(points.select(vec_col).first()[0])
    points = points.select(F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec"))
    targets = _distinct_targets(points, k + 1).checkpoint(eager=True)
    near = _nearest_of_vectors(pack_cells(targets, dim, k + 1, seed), dim, k + 1)
    # A vector's k + 1 nearest points hold the k nearest others of each of its points.
    found = near.join(targets.select(F.col("_ids")[0].alias("_seed"), "_vec"), "_seed").join(points, "_vec")
    others = F.slice(F.filter("_near", lambda other: other["id"] != F.col("_id")), 1, k)
    return found.select(F.col("_id").alias("id"), F.posexplode(others).alias("_at", "_other")).select(
        "id", F.col("_other.id").alias("neighbour_id"), F.col("_other.distance").alias("distance"),
        (F.col("_at") + 1).cast("int").alias("rank"),
    )


def certify_neighbours(points: DataFrame, pairs: DataFrame, bound: int, k: int, id_col: str = "id",
                       vec_col: str = "vector") -> DataFrame:
    """Check proposed neighbours against a rank bound, replacing the ones that fail.

    ``pairs`` holds ``id``, ``neighbour_id`` and ``rank`` (1 to k): a proposed
    rank-th neighbour of each point. A proposal is kept when fewer than
    ``bound`` other points lie strictly closer to the point than it does, that is
    when it is no farther than the point's ``bound``-th nearest. Otherwise the
    point's exact rank-th neighbour replaces it. Returns ``id``, ``rank``,
    ``neighbour_id`` and ``certified``.
    """
    vectors = points.select(F.col(id_col).alias("id"), F.col(vec_col).alias("_vec"))
    asked = pairs.select(F.col(id_col).alias("id"), "neighbour_id", "rank").join(vectors, "id").join(
        vectors.select(F.col("id").alias("neighbour_id"), F.col("_vec").alias("_nvec")), "neighbour_id"
    ).select("id", "rank", "neighbour_id", _distance(F.col("_vec"), F.col("_nvec")).alias("_d"))
    exact = exact_knn(points, max(bound, k), id_col, vec_col).groupBy("id").agg(
        F.max(F.when(F.col("rank") == bound, F.col("distance"))).alias("_limit"),
        F.map_from_entries(F.collect_list(F.when(F.col("rank") <= k, F.struct("rank", "neighbour_id")))).alias("_exact"),
    )
    # Without a limit there are fewer than ``bound`` other points at all.
    certified = F.col("_limit").isNull() | (F.col("_d") <= F.col("_limit"))
    return asked.join(exact, "id").select(
        "id", "rank", F.when(certified, F.col("neighbour_id")).otherwise(F.col("_exact")[F.col("rank")]).alias("neighbour_id"),
        certified.alias("certified"),
    )
