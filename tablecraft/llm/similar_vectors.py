"""Near-duplicate vectors by exact cosine threshold, found by walking pairs of cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.components import connected_components
from tablecraft.sources.tables import stored, table

# Radii of the tree's levels on the unit sphere: each half of the one above. The root covers everything.
RADII = (2.0, 1.0, 0.5, 0.25)
# More than rounding can add to a distance, also to one near zero.
SLACK = 1e-7
# A centre's points are divided only where new centres cover at least this many of them each.
LEAST_COVERED = 4


@dataclass
class CoverTree:
    """Nested levels of centres over ``points``.

    ``centres[l]`` are positions of points, ``owner[l]`` gives each point's place
    among them, ``reach[l]`` the largest distance from a centre to its points, and
    ``parent[l]`` each centre's place on the level above.
    """

    points: np.ndarray
    centres: list[np.ndarray]
    owner: list[np.ndarray]
    reach: list[np.ndarray]
    parent: list[np.ndarray]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosines(a, b)))


def cover(points: np.ndarray) -> np.ndarray:
    """Position of each unit vector's centre on each level of a cover tree, as one row per vector.

    A centre stays one on all lower levels. Distances are measured from centres
    only. Points that lie too far apart for a level's radius to gather them stay
    with the centre they have.
    """
    paths = np.zeros((len(points), len(RADII)), np.int64)
    undivided = np.zeros(len(points), bool)
    for level, radius in enumerate(RADII[1:], start=1):
        above = paths[:, level - 1]
        paths[:, level] = above
        order = np.argsort(above, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(above[order])) + 1):
            centre = above[members[0]]
            if undivided[centre] or len(members) < 2 * LEAST_COVERED:
                continue
            left, found = np.concatenate([[centre], members[members != centre]]), []
            while len(left) and len(found) < len(members) // LEAST_COVERED:
                near = distances(points[left], points[left[:1]])[:, 0] <= radius
                near[0] = True
                found.append(left[near])
                left = left[~near]
            if len(left):
                undivided[centre] = True
                continue
            for some in found:
                paths[some, level] = some[0]
    return paths


def tree_of(points: np.ndarray, paths: np.ndarray) -> CoverTree:
    """The tree that ``paths`` describes, without a search for centres."""
    tree = CoverTree(points, [], [], [], [])
    for level in range(paths.shape[1]):
        centres, owner = np.unique(paths[:, level], return_inverse=True)
        away = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * np.einsum("ij,ij->i", points, points[paths[:, level]])))
        reach = np.zeros(len(centres))
        np.maximum.at(reach, owner, away)
        tree.parent.append(tree.owner[-1][centres] if level else np.zeros(1, np.int64))
        tree.centres.append(centres)
        tree.owner.append(owner)
        tree.reach.append(reach)
    return tree


def close_pairs(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all point pairs with at least this cosine, by going down both trees at once.

    A pair of centres is given up where even their nearest points must lie too
    far apart. Only points below the pairs that are left are compared.
    """
    most = np.sqrt(2.0 - 2.0 * cosine) + SLACK
    alive = np.ones((1, 1), bool)
    for level in range(len(RADII)):
        alive = alive[a.parent[level]][:, b.parent[level]]
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        gap = distances(a.points[a.centres[level][rows]], b.points[b.centres[level][columns]])
        gap -= a.reach[level][rows][:, None] + b.reach[level][columns][None, :]
        alive[np.ix_(rows, columns)] &= gap <= most
        if not alive.any():
            break
    order = np.argsort(a.owner[-1], kind="stable")
    ends = np.cumsum(np.bincount(a.owner[-1], minlength=len(alive)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for centre in np.flatnonzero(alive.any(1)):
        rows = order[ends[centre - 1] if centre else 0: ends[centre]]
        columns = np.flatnonzero(alive[centre][b.owner[-1]])
        i, j = np.nonzero(cosines(a.points[rows], b.points[columns]) >= cosine)
        found.append((rows[i], columns[j]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Scaled first, so that squares of very large or small components stay in range.
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


@dataclass
class Cells:
    """Cells of one group's vectors: their centres, how far their vectors reach, and how many blocks they fill."""

    centres: np.ndarray
    reach: np.ndarray
    blocks: np.ndarray

    def near(self, cell: int, most: float) -> np.ndarray:
        """Cells that may hold a vector within ``most`` of one in ``cell``, itself included."""
        gap = distances(self.centres, self.centres[[cell]])[:, 0] - self.reach - self.reach[cell]
        gap[cell] = 0.0
        return np.flatnonzero((gap <= most + SLACK) & (self.blocks > 0))


def _in_groups(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Rows of a batch by label and vector length: key, positions and unit vectors."""
    keys = np.column_stack([batch.column("label").to_numpy(), batch.column("width").to_numpy()])
    for key in np.unique(keys, axis=0) if len(keys) else ():
        at = np.flatnonzero((keys == key).all(1))
        yield (int(key[0]), int(key[1])), at, unit_rows(batch.column("vector").take(pa.array(at)))


def _assign(centres: dict[tuple[int, int], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for key, at, units in _in_groups(batch):
                # A few rows at a time: a large group has thousands of centres.
                for start in range(0, len(at) if key in centres else 0, 256):
                    apart = distances(units[start: start + 256], centres[key])
                    cell[at[start: start + 256]], away[at[start: start + 256]] = apart.argmin(1), apart.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    return run


def _plant(cells: dict[tuple[int, int], Cells], cosine: float):
    """Builds the cover tree of one block, and names the pairs of blocks it takes part in."""
    most = np.sqrt(2.0 - 2.0 * cosine)

    def run(key: tuple, group: pa.Table) -> pa.Table:
        label, width, cell, part = (k.as_py() for k in key)
        group = group.combine_chunks().sort_by("node")
        own, known = (cell, part), cells.get((label, width))
        others = [(int(c), b) for c in known.near(cell, most) for b in range(known.blocks[c])] if known else [own]
        pairs = [f"{label}/{width}/" + "/".join(f"{c}.{b}" for c, b in sorted((own, other))) for other in others]
        n = group.num_rows
        paths = cover(unit_rows(group.column("vector").chunk(0)))
        return pa.table({
            "node": group.column("node"), "copies": group.column("copies"), "vector": group.column("vector"),
            "path": pa.array(list(paths), pa.list_(pa.int64())), "block": pa.array([f"{cell}.{part}"] * n, pa.string()),
            "pairs": pa.array([pairs] * n, pa.list_(pa.string())),
        })

    return run


def _compare(cosine: float):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        """Per vector of two blocks: how many vectors it links to, and one linked vector that joins it to its component here."""
        first, second = key[0].as_py().split("/")[-2:]
        group = group.combine_chunks().sort_by([("block", "ascending"), ("node", "ascending")])
        nodes, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        units = unit_rows(group.column("vector").chunk(0))
        paths = group.column("path").chunk(0).flatten().to_numpy().reshape(len(nodes), -1)
        blocks = group.column("block").to_numpy(zero_copy_only=False)
        split = int((blocks == blocks[0]).sum())
        if first == second:
            tree = tree_of(units, paths)
            i, j = close_pairs(tree, tree, cosine)
            i, j = i[i != j], j[i != j]
        elif split < len(nodes):
            i, j = close_pairs(tree_of(units[:split], paths[:split]), tree_of(units[split:], paths[split:]), cosine)
            i, j = np.concatenate([i, j + split]), np.concatenate([j + split, i])
        else:  # the other block of this pair holds no vector
            i = j = np.zeros(0, np.int64)
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, i, copies[j])
        root = np.arange(len(nodes))
        while True:
            lower = root.copy()
            np.minimum.at(lower, i, root[j])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        return pa.table({"node": pa.array(nodes), "links": pa.array(links), "root": pa.array(nodes[root])})

    return run


def vector_links(
    vectors: DataFrame, cosine: float = 0.93, block_rows: int = 1024, most_sampled: int = 20_000,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Links between vectors of one label with at least this cosine, as counts and components.

    Equal vectors are compared once. The rest is cut into cells around centres
    drawn from at most about ``most_sampled`` vectors, and cells into blocks of
    about ``block_rows``. Pairs of cells whose covering radii rule out a link are
    never compared. Each block's cover tree is built once and travels with its
    vectors. A pair of blocks is one task's work: it walks down both trees and
    returns a link count and a root per vector, never the pairs themselves. Every vector is compared exactly; the sample only
    places the centres.

    Vectors that are null, zero, or hold null or non-finite components, and
    vectors without a label, link with nothing. Vectors of different lengths
    don't link. Returns id, n_links, component_id and kept.
    """
    value = F.col(vector_column)
    sound = value.isNotNull() & F.col(label_column).isNotNull() & F.exists(value, lambda x: x != 0)
    sound &= F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("label"), F.coalesce(sound, F.lit(False)).alias("sound"), value.alias("vector"))
    nodes = rows.where("sound").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes.where("node IS NOT NULL").withColumn("width", F.size("vector").cast("long")), "distinct-vectors")

    # Only groups of more than one block are cut into cells, so what the driver holds is a small share of the rows.
    groups = nodes.groupBy("label", "width").count().where(F.col("count") > block_rows)
    counts = {(r["label"], r["width"]): r["count"] for r in groups.collect()}
    share = min(1.0, most_sampled / max(1, sum(counts.values())))
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    drawn = drawn.join(groups.select("label", "width"), ["label", "width"], "left_semi").orderBy("node").limit(2 * most_sampled)
    # A group that the sample misses is one cell.
    centres = {key: np.zeros((1, key[1])) for key in counts}
    for batch in drawn.select("label", "width", "vector").toArrow().combine_chunks().to_batches():
        for key, _, units in _in_groups(batch):
            centres[key] = units[: -(-counts[key] // block_rows)]
    placed = stored(nodes.mapInArrow(_assign(centres), f"{_columns(nodes)}, cell long, away double"), "vector-cells")
    sizes = placed.groupBy("label", "width", "cell").agg(F.max("away").alias("reach"), F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    sizes = stored(sizes, "cell-sizes")
    cells = {key: Cells(at, np.zeros(len(at)), np.zeros(len(at), np.int64)) for key, at in centres.items()}
    for r in sizes.join(groups.select("label", "width"), ["label", "width"], "left_semi").collect():
        group = cells[r["label"], r["width"]]
        group.reach[r["cell"]], group.blocks[r["cell"]] = r["reach"], r["blocks"]

    vector_type = nodes.schema["vector"].dataType.simpleString()
    parts = placed.join(sizes.select("label", "width", "cell", "blocks"), ["label", "width", "cell"])
    parts = parts.withColumn("part", F.pmod(F.xxhash64("node"), "blocks")).select("label", "width", "cell", "part", "node", "copies", "vector")
    planted = parts.groupBy("label", "width", "cell", "part").applyInArrow(
        _plant(cells, cosine), f"node long, copies long, vector {vector_type}, path array<long>, block string, pairs array<string>"
    )
    paired = planted.select("node", "copies", "vector", "path", "block", F.explode("pairs").alias("pair"))
    compared = paired.groupBy("pair").applyInArrow(_compare(cosine), "node long, links long, root long")
    compared = stored(compared.groupBy("node", "root").agg(F.sum("links").alias("links")), "vector-links")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))

    known = nodes.join(links, "node", "left").join(roots.withColumnRenamed("root", "component"), "node", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    found = rows.where("sound").join(known, ["label", "vector"], "left").select("id", "links", "component")
    every = found.unionByName(rows.where("NOT sound").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component")))
    component = F.coalesce("component", "id")
    return every.select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return vector_links(table(spark, folder, "embeddings"))
