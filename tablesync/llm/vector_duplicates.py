"""Near-duplicate vectors by cosine, found in low-dimensional blocks.

Two unit vectors with a high cosine are close, and a rotation keeps their distance. Cut into
blocks of dimensions, they cannot exceed their share of the squared distance in every block.
So each block is searched alone for pairs within its share, which needs only cells that
touch, and every pair found is verified on the whole vectors. A pair counts in the first
block that finds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.components import connected_components
from tablesync.llm.tables import kept, read

#: Least cosine of a link, blocks of a vector, and vectors of each side of a cell that one task holds.
LEAST_COSINE, BLOCKS, CELL_VECTORS = 0.93, 8, 5000
#: Room for rounding in the search; the verification has none.
SLACK = 1e-9
#: Pairs verified at once.
PAIRS = 1 << 16


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no block is flat."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    scaled = found / np.abs(found).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _budget(size: int, low: int, high: int) -> float:
    """The share of the squared distance of linked vectors that dimensions ``low`` to ``high`` may have."""
    return (2 - 2 * LEAST_COSINE) * (high - low) / size + SLACK


def _bounds(size: int) -> list[int]:
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int).tolist()


def _cells(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cell of every vector in each block: its place along the block's first direction."""
    for part in parts:
        for size, rows in part.groupby(part["embedding"].map(len)):
            turned, bounds = _unit(rows["embedding"]) @ _rotation(size), _bounds(size)
            for block, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                cell = np.floor(turned[:, low] / np.sqrt(_budget(size, low, high))).astype(int)
                yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "size": size, "block": block, "cell": cell})


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Number of links of each vector in one cell with its own and the next cell, and one partner to join groups."""
    size, block, cell = (int(rows[c].iloc[0]) for c in ("size", "block", "home"))
    known, asked = rows[~rows["asks"]], rows[rows["asks"]]
    if known.empty or asked.empty:
        return pd.DataFrame({"id": [], "other": [], "links": []})
    bounds, rotation = _bounds(size), _rotation(size)
    a, b = _unit(asked["embedding"]), _unit(known["embedding"])
    turned_a, turned_b = a @ rotation, b @ rotation
    ids_a, ids_b = asked["id"].to_numpy(), known["id"].to_numpy()
    copies_a, copies_b = asked["copies"].to_numpy(), known["copies"].to_numpy()
    same_cell = asked["cell"].to_numpy() == cell
    budgets = np.array([_budget(size, low, high) for low, high in zip(bounds[:-1], bounds[1:], strict=True)])
    span = slice(bounds[block], bounds[block + 1])
    links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    roots = np.arange(len(a) + len(b))
    for start in range(0, len(a), 1024):
        joined = [(np.arange(len(roots)), roots)]
        x, y = turned_a[start : start + 1024, span], turned_b[:, span]
        distance = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
        i, j = np.nonzero(distance <= budgets[block] + SLACK)
        i += start
        once = ~same_cell[i] | (ids_a[i] < ids_b[j])
        i, j = i[once], j[once]
        for k in range(0, len(i), PAIRS):
            p, q = i[k : k + PAIRS], j[k : k + PAIRS]
            shares = np.add.reduceat((turned_a[p] - turned_b[q]) ** 2, bounds[:-1], axis=1)
            right = ((shares <= budgets).argmax(axis=1) == block) & (shares <= budgets).any(axis=1)
            right &= np.einsum("ij,ij->i", a[p], b[q]) >= LEAST_COSINE
            p, q = p[right], q[right]
            np.add.at(links_a, p, copies_b[q])
            np.add.at(links_b, q, copies_a[p])
            joined.append((p, q + len(a)))
        roots = _spanning(*map(np.concatenate, zip(*joined, strict=True)))
    everyone, links = np.concatenate([ids_a, ids_b]), np.concatenate([links_a, links_b])
    found = pd.DataFrame({"id": everyone, "other": everyone[roots], "links": links})
    return found[found["links"] > 0]


def _spanning(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """For each node the first one that the pairs connect it with; every node stands in ``p``."""
    root = np.arange(p.max() + 1)
    while True:
        low = np.minimum(root[p], root[q])
        before = root.copy()
        np.minimum.at(root, root[p], low)
        np.minimum.at(root, root[q], low)
        root = root[root]
        if (root == before).all():
            return root


def vector_groups(vectors: DataFrame) -> DataFrame:
    """Links and linked groups of all vectors that share a label.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` and ``label``; other columns are ignored.
    Returns a row for each row: ``vec_id``, ``n_links`` (other rows at a cosine of 0.93 or
    more), ``component_id`` (the smallest id reachable) and ``kept`` (whether that is its own
    id). Rows without a label, and vectors that are null, empty, zero or hold null or
    non-finite numbers, are linked with nothing. So are vectors of unlike length. Equal
    vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fit = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    marked = rows.withColumn("fit", F.coalesce(fit, F.lit(False))).withColumn("same", F.when(F.col("fit"), F.xxhash64("label", "embedding")))
    one = [F.first("label").alias("label"), F.first("embedding").alias("embedding")]
    classes = marked.where("fit").groupBy(F.col("same").alias("id"))
    classes = kept(classes.agg(*one, F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    cells = kept(classes.select("id", "label", "embedding").mapInPandas(_cells, "id long, label string, size int, block int, cell int"))
    key = ["label", "size", "block"]
    asks = F.explode(F.array(*(F.struct(F.lit(asks).alias("asks"), (F.col("cell") - back).alias("home")) for asks, back in ((False, 0), (True, 0), (True, 1)))))
    dealt = cells.select("*", asks.alias("role")).select("*", "role.*").drop("role")
    # Both sides of a cell are cut into parts, and every two parts meet in one task.
    sizes = [F.ceil(F.count_if(side) / CELL_VECTORS).alias(name) for side, name in ((~F.col("asks"), "known_parts"), (F.col("asks"), "asked_parts"))]
    dealt = dealt.join(dealt.groupBy(*key, "home").agg(*sizes).where("known_parts > 0"), [*key, "home"])
    own = F.expr("pmod(xxhash64(id), if(asks, asked_parts, known_parts))")
    other = F.expr("explode(sequence(0L, if(asks, known_parts, asked_parts) - 1))")
    dealt = dealt.select("*", own.alias("own"), other.alias("other")).drop("known_parts", "asked_parts")
    dealt = dealt.selectExpr("*", "if(asks, other, own) AS known_part", "if(asks, own, other) AS asked_part").drop("own", "other")
    full = dealt.join(classes.select("id", "embedding", "copies"), "id")
    found = kept(full.groupBy(*key, "home", "known_part", "asked_part").applyInPandas(_linked, "id long, other long, links long"))
    groups = connected_components(found.select("id", "other")).toDF("id", "first")
    members = classes.select("id", "vec_id", "copies").join(groups, "id", "left").withColumn("first", F.coalesce("first", "id"))
    members = members.join(members.groupBy("first").agg(F.min("vec_id").alias("component_id")), "first")
    members = members.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    members = members.select(F.col("id").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    joined = marked.drop("embedding").join(members, "same", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Linked groups of all embeddings of a data set."""
    return vector_groups(read(spark, folder, "embeddings"))
