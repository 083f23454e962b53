"""Near-duplicate vectors by cosine, searched in navigable small-world graphs.

Distinct vectors are dealt into shards, and each shard gets a hierarchical
navigable small-world graph (HNSW).  Every vector queries every shard.  A search
keeps a beam of the nearest vectors met; where a whole beam lies within the
threshold, it is widened for that query, so dense groups are followed to their
end.  In every search, queries are audited against all vectors of the shard until
enough links to other vectors were seen, and all beams double until the search
finds nearly all of them.

A task loads a graph once, and blocks of queries stream past it.  Where there are
fewer shards than cores, several tasks load the same graph.

Each candidate's cosine is computed again in double precision.  A search returns
link counts and only those links that connect new groups; components are the
union over all shards.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.llm.forest import Groups
from profitlake.operators.graph import connected_components
from profitlake.session import ensure_checkpoint_dir

COSINE = 0.9
SHARD_ROWS, BLOCK_ROWS = 32_768, 4_096
#: Neighbours a vector keeps on each level, twice as many on the lowest.
DEGREE = 12
#: Places on the lowest level for vectors that nothing else links to.
ADOPTED = 4
#: Beam that links new vectors, the one that searches start with, and queries searched together.
BEAM, FIRST_BEAM, QUERIES_AT_ONCE = 24, 12, 256
#: Partitions for each core, for graphs and searches.
SPREAD = 4
#: Queries audited at a time and at most, links after which an audit ends, and those to be found.
AUDITED, AUDITED_MOST, AUDITED_LINKS, RECALL = 256, 2_048, 200, 0.99


def _spread(similar: np.ndarray, pairwise: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` neighbours a row, near ones that are not near each other.

    ``similar`` has the candidates' similarity to their row (-inf: none) and
    ``pairwise`` that among the candidates.  Free places go to the nearest left.
    Returns positions, nearest first, with -1 for none.
    """
    rows = np.arange(len(similar))
    chosen = np.full((len(similar), most), -1)
    open_, left = similar.copy(), similar.copy()
    for n in range(most):
        best = open_.argmax(axis=1)
        spare = np.isneginf(open_[rows, best])
        best[spare] = left[spare].argmax(axis=1)
        found = ~np.isneginf(left[rows, best])
        chosen[found, n] = best[found]
        left[rows[found], best[found]] = -np.inf
        open_[rows, best] = -np.inf
        open_[(pairwise[rows, best] > similar) & ~spare[:, None]] = -np.inf
    return chosen


class Graph:
    """A small-world graph over unit vectors, built and searched in batches."""

    def __init__(self, unit: np.ndarray):
        self.unit = np.ascontiguousarray(unit, dtype=np.float32)
        n = len(unit)
        draw = np.random.default_rng(n).random(n)
        # Sorted by level, every level is a prefix of the vectors.
        levels = np.minimum((-np.log(1 - draw) / np.log(DEGREE)).astype(int), 6)
        self.order = np.argsort(-levels, kind="stable")
        self.unit = self.unit[self.order]
        sizes = [int((levels >= level).sum()) for level in range(int(levels.max(initial=0)) + 1)]
        self.links = [np.full((size, DEGREE * (1 if level else 2)), -1, np.int32)
                      for level, size in enumerate(sizes)]
        done = 0
        while done < n:
            step = min(max(64, done), 1024, n - done)
            self._insert(done, done + step)
            done += step
        if n:
            self._adopt()

    @classmethod
    def restored(cls, unit: np.ndarray, order: np.ndarray, links: list[np.ndarray]) -> Graph:
        """A graph built earlier over the same vectors."""
        graph = cls.__new__(cls)
        graph.unit, graph.order, graph.links = unit[order].astype(np.float32), order, links
        return graph

    def _insert(self, begin: int, end: int) -> None:
        """Link the vectors from ``begin`` to ``end`` to those before and to each other."""
        entry = None
        for level in range(len(self.links) - 1, -1, -1):
            links = self.links[level]
            fresh = np.arange(begin, min(end, len(links)))
            if begin:
                width = 2 * BEAM if len(fresh) else 1
                ids, values = self._beam(self.unit[begin:end], level, width, entry,
                                         min(begin, len(links)))
                entry = ids[:, :1]
            if not len(fresh):
                continue
            own = self.unit[fresh]
            inner = own @ own.T
            np.fill_diagonal(inner, -np.inf)
            width = min(len(fresh), 2 * DEGREE)
            near = np.argpartition(-inner, width - 1, axis=1)[:, :width]
            found, similar = near + begin, np.take_along_axis(inner, near, axis=1)
            if begin:
                found = np.hstack([found, ids[:len(fresh)]])
                similar = np.hstack([similar, values[:len(fresh)]])
            links[fresh] = self._choose(fresh, np.where(np.isneginf(similar), -1, found),
                                        links.shape[1])
            self._link_back(level, fresh)

    def _reached(self, links: np.ndarray) -> np.ndarray:
        """Which vectors can be reached from the first one."""
        seen, front = np.zeros(len(links), dtype=bool), np.array([0])
        while len(front):
            seen[front] = True
            near = np.unique(links[front])
            front = near[(near >= 0) & ~seen[near]]
        return seen

    def _adopt(self) -> None:
        """Link to every vector that no path reaches, from the nearest one with room for it.

        In dense groups some vectors are among the nearest of no other.
        """
        links = np.hstack([self.links[0], np.full((len(self.unit), ADOPTED), -1, np.int32)])
        while not (seen := self._reached(links)).all():
            for lost in np.flatnonzero(~seen):
                room = seen & (links[:, -1] < 0)
                near = np.where(room, self.unit @ self.unit[lost], -np.inf).argmax()
                links[near, np.argmax(links[near, -ADOPTED:] < 0) - ADOPTED] = lost
        self.links[0] = links

    def _choose(self, rows: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
        out = np.full((len(rows), most), -1, np.int32)
        for at in range(0, len(rows), QUERIES_AT_ONCE):
            part = found[at:at + QUERIES_AT_ONCE]
            near = self.unit[part]
            similar = np.einsum("qd,qkd->qk", self.unit[rows[at:at + QUERIES_AT_ONCE]], near)
            similar[part < 0] = -np.inf
            chosen = _spread(similar, near @ near.transpose(0, 2, 1), most)
            picked = np.take_along_axis(part, np.maximum(chosen, 0), axis=1)
            out[at:at + QUERIES_AT_ONCE] = np.where(chosen < 0, -1, picked)
        return out

    def _link_back(self, level: int, fresh: np.ndarray) -> None:
        links = self.links[level]
        to, back = links[fresh].ravel(), np.repeat(fresh, links.shape[1])
        back, to = back[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        # Many new links to one vector: the nearest few hundred compete for its places.
        width = min(int(counts.max(initial=0)), 8 * DEGREE)
        place = np.arange(len(to)) - np.repeat(first, counts)
        fits = place < width
        offered = np.full((len(targets), width), -1)
        offered[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = back[fits]
        together = np.hstack([links[targets], offered])
        together.sort(axis=1)
        together[:, 1:][together[:, 1:] == together[:, :-1]] = -1
        links[targets] = self._choose(targets, together, links.shape[1])

    def _beam(self, queries: np.ndarray, level: int, width: int, entry: np.ndarray | None,
              known: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of the nearest vectors on a level, nearest first."""
        parts = [self._beam_part(queries[at:at + QUERIES_AT_ONCE], level, width,
                                 None if entry is None else entry[at:at + QUERIES_AT_ONCE], known)
                 for at in range(0, len(queries), QUERIES_AT_ONCE)]
        return tuple(np.concatenate(x) for x in zip(*parts))

    def _beam_part(self, queries, level, width, entry, known):
        links, rows = self.links[level], np.arange(len(queries))[:, None]
        entry = np.zeros((len(queries), 1), int) if entry is None else entry[:, :1]
        seen = np.zeros((len(queries), known), dtype=bool)
        seen[rows, entry] = True
        ids = np.full((len(queries), width), -1)
        values = np.full((len(queries), width), -np.inf, np.float32)
        ids[:, :1] = entry
        values[:, :1] = np.einsum("qd,qkd->qk", queries, self.unit[entry])
        waiting = values > -np.inf
        ahead = max(2, width // 16)
        while waiting.any():
            order = np.where(waiting, values, -np.inf)
            step = min(ahead, width)
            nxt = np.argpartition(-order, step - 1, axis=1)[:, :step] if step < width else \
                np.tile(np.arange(width), (len(queries), 1))
            going = np.take_along_axis(waiting, nxt, axis=1)
            np.put_along_axis(waiting, nxt, False, axis=1)
            near = links[np.take_along_axis(ids, nxt, axis=1)]
            near = np.where(going[:, :, None], near, -1).reshape(len(queries), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[near >= known] = -1
            near[seen[rows, np.maximum(near, 0)]] = -1
            some = near.max(axis=0) >= 0
            near = near[:, some]
            if not near.shape[1]:
                continue
            q, k = np.nonzero(near >= 0)
            seen[q, near[q, k]] = True
            similar = np.full(near.shape, -np.inf, np.float32)
            similar[q, k] = np.einsum("nd,nd->n", queries[q], self.unit[near[q, k]])
            all_ids, all_values = np.hstack([ids, near]), np.hstack([values, similar])
            all_waiting = np.hstack([waiting, near >= 0])
            keep = np.argpartition(-all_values, width - 1, axis=1)[:, :width]
            ids, values, waiting = (np.take_along_axis(x, keep, axis=1)
                                    for x in (all_ids, all_values, all_waiting))
        best = np.argsort(-values, axis=1, kind="stable")
        return np.take_along_axis(ids, best, axis=1), np.take_along_axis(values, best, axis=1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of about the ``width`` nearest vectors, -1 for none."""
        entry = None
        for level in range(len(self.links) - 1, 0, -1):
            entry = self._beam(queries, level, 1, entry, len(self.links[level]))[0]
        ids, values = self._beam(queries, 0, width, entry, len(self.unit))
        return np.where(ids < 0, -1, self.order[ids]), values

    def within(self, queries: np.ndarray, own: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
        """(query, ids) of the vectors at least ``least`` similar, for queries with any.

        ``own`` is the place of each query among the vectors, or -1; matches with it don't count
        in the audit.
        """
        # A margin for single precision; the caller checks each pair again.
        least, width = least - 1e-5, min(FIRST_BEAM, len(self.unit))
        linked, links, order = [], 0, np.random.default_rng(1).permutation(len(queries))[:AUDITED_MOST]
        for at in range(0, len(order), AUDITED):
            part = order[at:at + AUDITED]
            near = queries[part] @ self.unit.T >= least
            near &= self.order != own[part, None]
            linked.append(part[near.any(axis=1)])
            links += int(near.sum())
            if links >= AUDITED_LINKS:
                break
        linked = np.concatenate([*linked, np.zeros(0, int)])
        while links and width < len(self.unit):
            found = sum(int((ids != own[linked[row]]).sum())
                        for row, ids in self._within(queries[linked], least, width))
            if found >= RECALL * links:
                break
            width = min(2 * width, len(self.unit))
        yield from self._within(queries, least, width)

    def _within(self, queries, least, width):
        todo = np.arange(len(queries))
        while len(todo):
            wider = []
            for at in range(0, len(todo), QUERIES_AT_ONCE):
                part = todo[at:at + QUERIES_AT_ONCE]
                ids, values = self.search(queries[part], width)
                full = (values >= least).all(axis=1) & (width < len(self.unit))
                wider.append(part[full])
                for row in np.flatnonzero((values[:, 0] >= least) & ~full):
                    yield int(part[row]), ids[row][values[row] >= least]
            todo, width = np.concatenate(wider), min(4 * width, len(self.unit))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    # Divided by their largest part first, so that squares neither overflow nor vanish.
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_shard(key: tuple, rows: pa.Table) -> pa.Table:
    vectors = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    graph = Graph(unit_vectors(vectors))
    packed = (key[0].as_py(), key[1].as_py(), rows["class"].to_numpy().tobytes(),
              rows["copies"].to_numpy().tobytes(), vectors.tobytes(),
              pickle.dumps((graph.order, graph.links)))
    return pa.table([pa.array([value], kind) for value, kind in zip(packed, (
        pa.int32(), pa.int32(), *[pa.binary()] * 4))], names=_SHARD)


_SHARD = ["dims", "shard", "classes", "copies", "vectors", "graph"]


def shard_links(queries: np.ndarray, query_classes: np.ndarray, vectors: np.ndarray,
                classes: np.ndarray, copies: np.ndarray, graph: Graph, least: float) -> np.ndarray:
    """Rows (class, other class or -1, links): links to other classes, and those that join new groups."""
    place = {c: n for n, c in enumerate(classes.tolist())}
    own = np.array([place.get(c, -1) for c in query_classes.tolist()])
    # A query that is itself in the shard shares its item with it.
    items = np.where(own < 0, len(classes) + np.arange(len(queries)), own).tolist()
    groups, out = Groups(len(classes) + len(queries)), []
    for query, ids in graph.within(queries.astype(np.float32), own, least):
        ids = ids[(vectors[ids] @ queries[query] >= least) & (ids != own[query])]
        if len(ids):
            out.append((query_classes[query], -1, copies[ids].sum()))
            out += [(query_classes[query], classes[n], 0) for n in groups.join(items[query], ids)]
    return np.array(out, dtype=np.int64).reshape(-1, 3)


def _links(element: str, least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for row in (batch.slice(n, 1) for batch in batches for n in range(len(batch))):
            classes = np.frombuffer(row["classes"][0].as_buffer(), np.int64)
            vectors = unit_vectors(np.frombuffer(row["vectors"][0].as_buffer(), element).reshape(len(classes), -1))
            if row["graph"][0].is_valid:  # a graph comes before the queries it is for
                copies = np.frombuffer(row["copies"][0].as_buffer(), np.int64)
                graph = Graph.restored(vectors, *pickle.loads(row["graph"][0].as_buffer()))
                shard = vectors, classes, copies, graph
                continue
            found = shard_links(vectors, classes, *shard, least)
            yield pa.record_batch([pa.array(c) for c in found.T.copy()], names=["class", "other", "links"])
    return search


def _blocks(element: str):
    """Cuts the vectors of a shard into blocks of queries."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, shard, classes, vectors in zip(*(batch[c] for c in ("dims", "shard", "classes", "vectors"))):
                dims, classes, vectors = dims.as_py(), classes.as_py(), vectors.as_py()
                width = dims * np.dtype(element).itemsize
                for n, at in enumerate(range(0, len(classes) // 8, BLOCK_ROWS)):
                    yield pa.record_batch(
                        [pa.array([dims], pa.int32()), pa.array([n + shard.as_py()], pa.int32()),
                         pa.array([classes[8 * at:8 * (at + BLOCK_ROWS)]]),
                         pa.array([vectors[width * at:width * (at + BLOCK_ROWS)]])],
                        names=["dims", "block", "classes", "vectors"])
    return cut


def _searches(shards: DataFrame, sizes: DataFrame, element: str) -> DataFrame:
    """Graphs and the blocks of queries for them, sorted so that each graph comes before its blocks."""
    count = sizes.agg(F.coalesce(F.sum("shards"), F.lit(1))).first()[0]
    cores = shards.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-2 * cores // count))
    graphs = shards.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    queries = (shards.mapInArrow(_blocks(element), "dims int, block int, classes binary, vectors binary")
               .join(F.broadcast(sizes), "dims")
               .select("dims", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                       (F.col("block") % parts).alias("part"), "classes", "vectors"))
    return (graphs.unionByName(queries, allowMissingColumns=True).repartition(SPREAD * cores, "dims", "shard", "part")
            .sortWithinPartitions("dims", "shard", "part", F.col("graph").isNull()))


def near_vectors(rows: DataFrame, least: float = COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link at a cosine of at least ``least``; equal vectors are searched
    once and link with each other.  NULL or zero vectors, and those with a NULL
    or non-finite part, link with nothing, and neither do vectors of different
    lengths.  ``component_id`` is the smallest vec_id reachable over links, and
    that vector is kept.  Rows with a NULL vec_id never name a component that
    has another id.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    part = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (F.col("embedding").isNotNull() & ~F.exists("embedding", part)
              & F.exists("embedding", lambda x: x != 0))
    marked = rows.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = (marked.where("usable").groupBy("embedding")
               .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
               .select("embedding", "first_id", "copies", F.size("embedding").alias("dims"),
                       F.monotonically_increasing_id().alias("class")).checkpoint())
    sizes = classes.groupBy("dims").agg(
        F.ceil(F.count(F.lit(1)) / SHARD_ROWS).cast("int").alias("shards"))
    cores = spark.sparkContext.defaultParallelism
    # Shards are few and small, but long to build; a fixed number of partitions keeps them apart.
    shards = (classes.join(sizes, "dims")
              .withColumn("shard", F.pmod(F.xxhash64("class"), "shards").cast("int"))
              .repartition(SPREAD * cores, "dims", "shard").groupBy("dims", "shard").applyInArrow(
                  _build_shard, "dims int, shard int, classes binary, copies binary, "
                                "vectors binary, graph binary").checkpoint())
    element = "<f4" if dict(rows.dtypes)["embedding"] == "array<float>" else "<f8"
    found = (_searches(shards, sizes, element)
             .mapInArrow(_links(element, least), "class long, other long, links long").checkpoint())
    counts = found.where("other < 0").groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other >= 0"), "class", "other")
    grouped = (classes.join(counts, "class", "left")
               .join(groups.withColumnRenamed("node", "class"), "class", "left")
               .select("embedding", "first_id",
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "class").alias("group")).checkpoint())
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    linked = (marked.where("usable").join(
        grouped.join(smallest, "group").select("embedding", "n_links", "component_id").checkpoint(),
        "embedding").select("vec_id", "n_links", "component_id"))
    alone = marked.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                              F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
