"""Near-duplicate embeddings by lattice hashing.

A few random projections to eight dimensions place each unit vector near a point of the E8
lattice, the densest packing there is in eight dimensions. Vectors that share a point, be it the
nearest or among the next nearest of either, are compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.llm.cells import compare_in_cells, roots
from reelsight.llm.components import connected_components
from reelsight.llm.storage import stored
from reelsight.operators.joins import spread_join

MIN_COSINE = 0.9

#: Projections, and neighbouring lattice points that a vector visits in each.
TABLES = 5
VISITS = 1

#: Length of a unit vector's projection on average. Longer means smaller cells: fewer vectors to
#: compare, and fewer pairs found. Here about 19 of 20 pairs with a cosine of just 0.9 meet.
SCALE = 1.6

#: Rows of a cell whose cosines are held at once.
_ROWS = 512

#: Vectors placed in the lattice at once.
_AT_ONCE = 4096


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8: even-sum whole numbers, or the same moved by one half everywhere."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def shortest_e8() -> np.ndarray:
    """The 240 shortest vectors of E8, from a lattice point to its neighbours."""
    whole = [v for v in product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(whole + half)


def lattice_cells(unit: np.ndarray, tables: int = TABLES, visits: int = VISITS) -> tuple[np.ndarray, np.ndarray]:
    """Home cells (rows, tables) and visited cells (rows, tables, visits) of unit vectors, as hashes."""
    home = np.zeros((len(unit), tables), dtype=np.int64)
    visited = np.zeros((len(unit), tables, visits), dtype=np.int64)
    steps = shortest_e8()
    for t in range(tables):
        random = np.random.default_rng([t, unit.shape[1]])
        # Directions at right angles, so that no part of a vector counts twice.
        spread = np.linalg.qr(random.standard_normal((max(unit.shape[1], 8), 8)))[0][:unit.shape[1]]
        x = unit @ spread * (SCALE * np.sqrt(max(unit.shape[1], 8) / 8)) + random.random(8)
        point, mixer = nearest_e8(x), random.integers(1, 1 << 62, size=9)
        name = lambda p: ((2 * p).astype(np.int64) * mixer[:8]).sum(axis=1) + mixer[8]
        home[:, t] = name(point)
        nearest = np.argsort(-((x - point) @ steps.T), axis=1)[:, :visits]
        for v in range(visits):
            visited[:, t, v] = name(point + steps[nearest[:, v]])
    return home, visited


def _with_nodes(vectors: DataFrame) -> DataFrame:
    """vectors without embedding, with _node (a hash of the vector, null if it is no direction) and _vector."""
    kept = [c for c in vectors.columns if c != "embedding"]
    schema = vectors.select(*kept, F.lit(0).cast("long").alias("_node"), F.lit(b"").alias("_vector")).schema
    for f in schema.fields[-2:]:
        f.nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, found = [], []
            for value in batch.column("embedding"):
                own = None
                if value.is_valid and not value.values.null_count:
                    own = value.values.to_numpy(zero_copy_only=False) + 0.0  # no negative zeros
                    with np.errstate(over="ignore", invalid="ignore"):
                        own = own if len(own) and np.isfinite(own).all() and own.any() else None
                found.append(None if own is None else own.astype("<f8" if own.dtype == np.float64 else "<f4").tobytes())
                nodes.append(None if own is None else xxhash.xxh64_intdigest(found[-1]) - (1 << 63))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(nodes, pa.int64()), pa.array(found, pa.binary())],
                                             names=[*kept, "_node", "_vector"])

    return vectors.mapInArrow(run, schema)


def _units(vectors: list[bytes], kind: str) -> np.ndarray:
    own = np.frombuffer(b"".join(vectors), dtype=kind).reshape(len(vectors), -1).astype(np.float64)
    own /= np.abs(own).max(axis=1, keepdims=True)
    return own / np.linalg.norm(own, axis=1, keepdims=True)


def _meeting_cell(home: np.ndarray, visited: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest cell in which rows i and j meet, so that each pair counts in one cell only."""
    first = np.full(len(i), np.iinfo(np.int64).max)
    for t in range(home.shape[1]):
        a, b = home[i, t], home[j, t]
        np.minimum(first, a, out=first, where=a == b)
        for v in range(visited.shape[2]):
            np.minimum(first, a, out=first, where=a == visited[j, t, v])
            np.minimum(first, b, out=first, where=b == visited[i, t, v])
            for w in range(visited.shape[2]):
                np.minimum(first, visited[i, t, v], out=first, where=visited[i, t, v] == visited[j, t, w])
    return first


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Every row of vectors (vec_id long, embedding array) with its links, without the embedding.

    n_links long counts the other rows found with a cosine of at least min_cosine, equal
    vectors included. component_id is the smallest vec_id that can be reached over links, the
    row's own included, and kept says whether that is the row's own id. A vector that is null,
    zero or empty, or holds a null or non-finite component, links with nothing; vectors of
    different length do not link. Existing columns of these names are replaced.
    """
    kind = "<f8" if "double" in dict(vectors.dtypes)["embedding"] else "<f4"
    rows = stored(_with_nodes(vectors.drop("n_links", "component_id", "kept", "_node", "_vector")), "vectors")
    # Equal vectors are one node with so many copies.
    nodes = stored(rows.where("_node IS NOT NULL").groupBy("_node")
                   .agg(F.max("_vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first")), "nodes")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v.as_py()) for v in batch.column("vector")])
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                for start in range(0, len(same), _AT_ONCE):
                    part = batch.take(pa.array(same[start:start + _AT_ONCE]))
                    home, visited = lattice_cells(_units(part.column("vector").to_pylist(), kind))
                    every = np.concatenate([home, visited.reshape(len(home), -1)], axis=1)
                    row = pa.array(np.repeat(np.arange(len(every)), every.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(every.ravel()), *(part.column(c).take(row) for c in ("_node", "vector", "copies"))],
                        names=["cell", "node", "vector", "copies"])

    def compare(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        node, copies, side = (table[c].to_numpy() for c in ("node", "copies", "side"))
        lattice = table["lattice_cell"].to_numpy()
        vectors_ = table["vector"].to_pylist()
        lengths = np.array(list(map(len, vectors_)))
        places = [np.zeros((len(node), TABLES), dtype=np.int64), np.zeros((len(node), TABLES, VISITS), dtype=np.int64)]
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            for start in range(0, len(at), _AT_ONCE):
                part = at[start:start + _AT_ONCE]
                for all_, own in zip(places, lattice_cells(_units([vectors_[k] for k in part], kind))):
                    all_[part] = own
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low < 2:
                continue
            # The same vector may both live in a cell and visit it.
            _, own = np.unique(node[low:high], return_index=True)
            own += low
            if len(own) < 2:
                continue
            unit = _units([vectors_[k] for k in own], kind)
            home, visited = places[0][own], places[1][own]
            links = np.zeros(len(own), dtype=np.int64)
            for start in range(0, len(own), _ROWS):
                i, j = np.nonzero(unit[start:start + _ROWS] @ unit.T >= min_cosine)
                i += start
                new = (i < j) & ((side[own[i]] != side[own[j]]) | (side[own[i]] == 0))
                i, j = i[new], j[new]
                once = _meeting_cell(home, visited, i, j) == lattice[low]
                links += np.bincount(i[once], weights=copies[own[j[once]]], minlength=len(own)).astype(np.int64)
                links += np.bincount(j[once], weights=copies[own[i[once]]], minlength=len(own)).astype(np.int64)
            if links.any():
                root = roots(len(own), lambda i, others: unit[others] @ unit[i] >= min_cosine)
                found.append((node[own], node[own[root]], links))
        a, b, n = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3
        return pa.table({"a": a, "b": b, "links": n})

    visits = nodes.mapInArrow(cells, "cell long, node long, vector binary, copies long").withColumn("lattice_cell", F.col("cell"))
    found = stored(compare_in_cells(visits, nodes.count() * TABLES * (1 + VISITS), compare, "a long, b long, links long"), "vector-links")
    links = found.groupBy(F.col("a").alias("_node")).agg(F.sum("links").alias("_links"))
    roots_ = connected_components(found.select("a", "b")).select(F.col("node").alias("_node"), "root")
    joined = nodes.select("_node", "copies", "first").join(links, "_node", "left").join(roots_, "_node", "left")
    joined = stored(joined.withColumn("root", F.coalesce("root", "_node")), "joined-nodes")
    smallest = joined.groupBy("root").agg(F.min("first").alias("_component"))
    # One group, and one vector, may hold a large part of all rows.
    result = stored(spread_join(joined, smallest, ["root"], "_node").select(
        "_node", "_component", (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("_n")), "grouped-nodes")
    names = [c for c in rows.columns if c not in ("_node", "_vector")]
    component = F.coalesce("_component", "vec_id")
    rows = rows.select(*names, "_node")
    grouped = spread_join(rows.where("_node IS NOT NULL"), result, ["_node"], "vec_id")
    return grouped.unionByName(rows.where("_node IS NULL"), allowMissingColumns=True).select(
        *names, F.coalesce("_n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))

