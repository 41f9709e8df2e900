"""Near-duplicate embeddings: all pairs above a cosine threshold, by nested balls."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.graph import connected_components, local_components
from shopfloor.session import materialize

MIN_COSINE = 0.95
# Top-level balls at most; their centres are sent to all tasks.
MAX_CELLS = 512
# Vectors compared in one task, on either side (about).
BLOCK_ROWS = 4_096
# A ball that needs more than this many balls of half its radius has no structure to use.
MAX_CHILDREN = 24
LEAF_ROWS = 512
SLACK = 1e-9
# Vectors without an id are numbered from here while they are compared.
UNNAMED = 1 << 62


@dataclass
class Ball:
    """A node of the tree: rows within ``radius`` of ``centre``, and balls of half the radius that cover them."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Ball] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Nested balls with halving radii over ``rows``, down to small or structureless leaves."""
    centre = vectors[rows[0]]
    nearest = np.linalg.norm(vectors[rows] - centre, axis=1)
    ball = Ball(centre, float(nearest.max()), rows)
    if len(rows) <= LEAF_ROWS or ball.radius < SLACK:
        return ball
    owner, n = np.zeros(len(rows), dtype=np.int64), 1
    while nearest.max() > ball.radius / 2:
        if n == MAX_CHILDREN:
            return ball
        far = np.linalg.norm(vectors[rows] - vectors[rows[nearest.argmax()]], axis=1)
        closer = far < nearest
        owner[closer], nearest, n = n, np.minimum(nearest, far), n + 1
    ball.children = [cover_tree(vectors, rows[owner == i]) for i in range(n) if (owner == i).any()]
    return ball


def linked_rows(a: np.ndarray, b: np.ndarray | None, weight_a: np.ndarray, weight_b: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Links between the unit vectors ``a`` and ``b`` (or within ``a`` if ``b`` is None).

    Returns the weight linked to each row of either side, and edges ``(rows of a, rows of
    b)`` that connect what the links connect. Two balls are traversed together: a pair too
    far apart is dropped, one close enough throughout is linked as a whole, and others are
    split at the larger ball or, at the leaves, compared row by row.
    """
    reach = math.sqrt(2 - 2 * min_cosine)
    same = b is None
    b, weight_b = (a, weight_a) if same else (b, weight_b)
    count_a, count_b, edges = np.zeros(len(a)), np.zeros(len(b)), []
    root = cover_tree(a, np.arange(len(a)))
    stack = [(root, root if same else cover_tree(b, np.arange(len(b))))]
    while stack:
        x, y = stack.pop()
        apart = float(np.linalg.norm(x.centre - y.centre))
        if apart - x.radius - y.radius > reach + SLACK:
            continue
        if not (same and x is y) and apart + x.radius + y.radius < reach - SLACK:
            count_a[x.rows] += weight_b[y.rows].sum()
            count_b[y.rows] += weight_a[x.rows].sum()
            edges += [(x.rows, np.full(len(x.rows), y.rows[0])), (np.full(len(y.rows), x.rows[0]), y.rows)]
        elif same and x is y and x.children:
            stack += [(c, d) for i, c in enumerate(x.children) for d in x.children[i:]]
        elif x.children and (x.radius >= y.radius or not y.children):
            stack += [(c, y) for c in x.children]
        elif y.children:
            stack += [(x, c) for c in y.children]
        else:
            for part in np.array_split(x.rows, len(x.rows) // 1024 + 1):
                near = a[part] @ b[y.rows].T >= min_cosine
                if same and x is y:
                    near[part[:, None] == y.rows[None, :]] = False
                i, j = np.nonzero(near)
                if len(i):
                    count_a[part] += near @ weight_b[y.rows]
                    if not (same and x is y):
                        count_b[y.rows] += weight_a[part] @ near
                    edges.append((part[i], y.rows[j]))
    return (count_a + count_b if same else count_a), count_b, edges


def unit_vectors(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row ``(vec_id, n_links, component_id, kept)`` per vector.

    Vectors of one table have one length. Two are linked if their cosine, in double
    precision, is at least ``min_cosine``; ``component_id`` is the smallest id reachable
    and its vector is ``kept``. Vectors that are null, zero or hold null or non-finite
    parts link with nothing. Equal vectors are compared once and counted by their number.
    Vectors with a null id take part; a group of such vectors alone has a null
    ``component_id``. Ids are below 2**62.

    Every vector goes to the nearest of a bounded number of centres; large cells are cut
    into blocks of about ``block_rows``. It then meets the blocks of each cell that its
    distance to the centre cannot rule out. Clustered vectors meet few blocks. Vectors
    spread evenly over many dimensions meet all, and no exact method avoids that.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(finite, F.lit(False))
    unnamed = F.pmod(F.xxhash64("v"), F.lit(UNNAMED)) + UNNAMED
    distinct = materialize(
        source.where(usable).groupBy("v").agg(F.coalesce(F.min("vec_id"), unnamed).alias("id"), F.count(F.lit(1)).cast("double").alias("copies")), "vectors"
    )
    total = distinct.count()
    n_cells = min(MAX_CELLS, 1 + total // block_rows)
    picked = distinct.orderBy(F.xxhash64("id")).limit(n_cells).toPandas()
    if picked.empty:
        return source.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centres = unit_vectors(picked["v"])
    reach = math.sqrt(2 - 2 * min_cosine)

    def distances(batch: pd.DataFrame) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * unit_vectors(batch["v"]) @ centres.T, 0))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = distances(batch)
            yield batch.assign(cell=far.argmin(axis=1), far=far.min(axis=1))

    homes = materialize(distinct.mapInPandas(settle, "v array<double>, id long, copies double, cell int, far double"), "vector-cells")
    sizes = homes.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).toPandas().set_index("cell")
    radius = sizes["radius"].reindex(range(n_cells), fill_value=-10.0).to_numpy()
    blocks = -(-sizes["n"].reindex(range(n_cells), fill_value=0).to_numpy() // block_rows)
    first = np.concatenate([[0], np.cumsum(blocks)])

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.iloc[at : at + 1000]
                far, cell = distances(batch), batch["cell"].to_numpy()
                mixed = batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
                own = first[cell] + mixed.astype(np.int64) % blocks[cell]
                # A link's other end lies in its cell's ball, and closer to that centre than to any other.
                open_cells = (far <= radius + reach + 1e-6) & (far <= far.min(axis=1, keepdims=True) + 2 * reach + 1e-6)
                row, target = np.nonzero(np.repeat(open_cells, blocks, axis=1))
                low, high = np.minimum(own[row], target), np.maximum(own[row], target)
                sent = batch[["id", "copies", "v"]].iloc[row]
                yield sent.assign(low=low, high=high, block=own[row], v=[v.astype(np.float64).tobytes() for v in sent["v"]])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        x = np.frombuffer(b"".join(group["v"]), dtype=np.float64).reshape(len(group), -1)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        left = (group["block"] == group["low"]).to_numpy()
        if group["low"].iloc[0] == group["high"].iloc[0]:
            links, _, edges = linked_rows(x, None, copies, copies, min_cosine)
            other = ids
        elif left.all() or not left.any():
            return pd.DataFrame({"id": [], "links": [], "root": []})
        else:
            a, b, edges = linked_rows(x[left], x[~left], copies[left], copies[~left], min_cosine)
            links, other = np.concatenate([a, b]), ids[~left]
            ids, own = np.concatenate([ids[left], other]), ids[left]
        if not edges:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        start = other if other is ids else own
        nodes, roots = local_components(start[np.concatenate([e[0] for e in edges])], other[np.concatenate([e[1] for e in edges])])
        found = pd.DataFrame({"id": ids, "links": links}).query("links > 0")
        return found.assign(root=found["id"].map(dict(zip(nodes.tolist(), roots.tolist(), strict=True))))

    met = homes.mapInPandas(visit, "id long, copies double, v binary, low int, high int, block int")
    links = materialize(met.groupBy("low", "high").applyInPandas(compare, "id long, links double, root long"), "vector-links")
    groups = connected_components(links, "id", "root").withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    told = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n"), F.coalesce("component", "id").alias("c")
    ).withColumn("c", F.when(F.col("c") < UNNAMED, F.col("c")))
    return source.select("vec_id", F.when(usable, F.col("v")).alias("v")).join(told, "v", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("c", "vec_id").alias("component_id"),
        F.coalesce("c", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every row of ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
