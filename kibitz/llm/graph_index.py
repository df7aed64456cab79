"""Approximate nearest neighbours by cosine: hierarchical navigable small-world graphs.

Rows are dealt into shards by a hash of their id.  A task builds one shard's graph:
every vector belongs to the bottom layer, and each further layer holds a random part
of the one below.  Vectors are numbered from the highest layer down, so a layer is the
vectors below some number, and its links are one flat array of neighbour numbers.
A search walks down the layers in every shard, and the shards' results are merged.

Equal vectors share one node, which lists their ids; so many copies neither
crowd each other's links nor hide one another from a search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.llm.storage import stored
from kibitz.llm.texts import column

SHARD_ROWS, QUERIES_PER_BLOCK = 16384, 4096
#: Links of a node in upper layers (twice as many in the bottom layer), and candidates kept while building.
LINKS, BUILD_WIDTH, SEARCH_WIDTH = 16, 64, 96
STEP = 256


def best_first(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray,
               width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nodes nearest to each query that a walk over ``links`` finds, nearest first.

    All queries walk at once: each opens its nearest unopened candidate, until none
    is left among its best.  ``starts`` holds one node per query.  Places without a node have
    similarity -inf.  Links are padded with the node's own number.
    """
    every = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links)), bool)
    seen[every, starts] = True
    nodes = np.zeros((len(queries), width), np.int64)
    near = np.full((len(queries), width), -np.inf, np.float32)
    unopened = np.zeros((len(queries), width), bool)
    nodes[:, 0], unopened[:, 0] = starts, True
    near[:, 0] = (vectors[starts] * queries).sum(axis=1)
    while True:
        waiting = np.where(unopened, near, -np.inf)
        place = waiting.argmax(axis=1)
        rows = np.flatnonzero(waiting[every, place] > -np.inf)
        if not len(rows):
            order = np.argsort(-near, axis=1, kind="stable")
            return np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        unopened[rows, place[rows]] = False
        found = links[nodes[rows, place[rows]]]
        new = ~seen[rows[:, None], found]
        seen[rows[:, None], found] = True
        similar = np.matmul(vectors[found], queries[rows][:, :, None])[:, :, 0]
        similar[~new] = -np.inf
        merged = np.concatenate([near[rows], similar], axis=1)
        best = np.argpartition(-merged, width - 1, axis=1)[:, :width]
        near[rows] = np.take_along_axis(merged, best, 1)
        nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], found], axis=1), best, 1)
        unopened[rows] = np.take_along_axis(np.concatenate([unopened[rows], new], axis=1), best, 1)


def spread_links(vectors: np.ndarray, owners: np.ndarray, nodes: np.ndarray, near: np.ndarray,
                 count: int) -> np.ndarray:
    """``count`` links of each owner from its candidates, in different directions where possible.

    Going from near to far, a candidate nearer to a chosen one than to the owner
    waits; waiting ones fill the places left over.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    candidates = vectors[nodes]
    between = np.matmul(candidates, candidates.transpose(0, 2, 1))
    usable = near > -np.inf
    chosen = np.zeros(nodes.shape, bool)
    closest = np.full(nodes.shape, -np.inf, np.float32)
    for at in range(nodes.shape[1]):
        take = usable[:, at] & (closest[:, at] < near[:, at])
        chosen[:, at] = take
        np.maximum(closest, np.where(take[:, None], between[:, at], -np.inf), out=closest)
    rank = np.where(chosen, 0, np.where(usable, 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :count]
    links = np.where(np.take_along_axis(usable, first, 1), np.take_along_axis(nodes, first, 1), owners[:, None])
    return np.pad(links, ((0, 0), (0, count - links.shape[1])), mode="edge") if links.shape[1] < count else links


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Let the neighbours of new nodes link to them too, as far as they have room or the link is better."""
    owner, node = links[new].ravel(), np.repeat(new, links.shape[1])
    owner, node = owner[owner != node], node[owner != node]
    order = np.lexsort((node, owner))
    owner, node = owner[order], node[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    for turn in range(0, int(rank.max(initial=-1)) + 1, 16):
        part = (rank >= turn) & (rank < turn + 16)
        owners, row = np.unique(owner[part], return_inverse=True)
        offered = np.repeat(owners[:, None], 16, axis=1)
        offered[row, rank[part] - turn] = node[part]
        nodes = np.concatenate([links[owners], offered], axis=1)
        near = np.matmul(vectors[nodes], vectors[owners][:, :, None])[:, :, 0]
        ordered = np.sort(nodes, axis=1)
        twice = np.zeros(nodes.shape, bool)
        np.put_along_axis(twice, np.argsort(nodes, axis=1, kind="stable")[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
        near[twice | (nodes == owners[:, None])] = -np.inf
        full = (near > -np.inf).sum(axis=1) > links.shape[1]
        links[owners[full]] = spread_links(vectors, owners[full], nodes[full], near[full], links.shape[1])
        # With room for all of them there is nothing to choose.
        free, nodes, near = owners[~full], nodes[~full], near[~full]
        first = np.argsort(-near, axis=1, kind="stable")[:, :links.shape[1]]
        links[free] = np.where(np.take_along_axis(near, first, 1) > -np.inf, np.take_along_axis(nodes, first, 1),
                               free[:, None])


def build_graph(vectors: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Links of each layer, from the smallest layer to that of all ``vectors`` (of length 1)."""
    layers: list[np.ndarray] = []
    for size in sizes:
        width = min(size, LINKS * (2 if size == sizes[-1] else 1))
        links = np.repeat(np.arange(size)[:, None], width, axis=1)
        done = 1
        while done < size:
            new = np.arange(done, min(size, done + min(done, STEP)))
            near_nodes, near = best_first(vectors, links, vectors[new], descend(vectors, layers, vectors[new]),
                                          min(BUILD_WIDTH, done))
            # Nodes that come in the same step can only find each other here.
            among = vectors[new] @ vectors[new].T
            np.fill_diagonal(among, -np.inf)
            nodes = np.concatenate([near_nodes, np.broadcast_to(new, among.shape)], axis=1)
            near = np.concatenate([near, among], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_WIDTH]
            links[new] = new[:, None]
            links[new, :LINKS] = spread_links(vectors, new, np.take_along_axis(nodes, best, 1),
                                              np.take_along_axis(near, best, 1), min(LINKS, width))
            _link_back(vectors, links, new)
            done = new[-1] + 1
        layers.append(links)
    return layers


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The node from which each query enters the layer below ``layers``."""
    starts = np.zeros(len(queries), np.int64)
    for links in layers:
        starts = best_first(vectors, links, queries, starts, 1)[0][:, 0]
    return starts


def layer_sizes(count: int) -> list[int]:
    """Each layer holds one in ``LINKS`` of the next; the last one holds all."""
    sizes = [count]
    while sizes[0] > LINKS:
        sizes.insert(0, -(-sizes[0] // LINKS))
    return sizes


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["place", "id"], kind="stable")
    vectors = np.stack(rows["vector"]).astype(np.float64) + 0.0  # no negative zeros: equal vectors are equal bytes
    keys = vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    _, first, node = np.unique(keys, return_index=True, return_inverse=True)
    # Nodes in the random order of "place", so that the layers are random parts.
    order = np.argsort(first)
    node = np.argsort(order)[node]
    by_node = np.lexsort((rows["id"].to_numpy(), node))
    distinct = vectors[first[order]]
    layers = build_graph(_unit(distinct).astype(np.float32), layer_sizes(len(distinct)))
    return pd.DataFrame({
        "length": [rows["length"].iloc[0]], "shard": [rows["shard"].iloc[0]], "nodes": [len(distinct)],
        "ids": [rows["id"].to_numpy()[by_node]],
        "firsts": [np.searchsorted(node[by_node], np.arange(len(distinct) + 1)).astype(np.int32)],
        "vectors": [distinct.tobytes()], "links": [np.concatenate([l.ravel() for l in layers]).astype(np.int32).tobytes()]})


def usable_vector(vector: Column) -> Column:
    """The vector as doubles; null if it is null, zero, empty or has null or non-finite components."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(doubles, lambda x: x != 0), doubles)


def build_index(rows: DataFrame, row_id: str = "id", vector: str = "vector") -> DataFrame:
    """Graphs over all rows, one row per shard and vector length, stored below ``spark.checkpoint.dir``.

    Rows with a null id or without a usable vector (see :func:`usable_vector`) take no part.
    """
    kind = rows.schema[row_id].dataType.simpleString()
    rows = rows.select(column(row_id).alias("id"), usable_vector(column(vector)).alias("vector")).where(
        "id IS NOT NULL AND vector IS NOT NULL").withColumn("length", F.size("vector"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    dealt = rows.withColumn("place", F.xxhash64(F.lit(1), "id", "vector")).withColumn(
        "shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("length", "shard").applyInPandas(
        _build, f"length int, shard int, nodes int, ids array<{kind}>, firsts array<int>, vectors binary, links binary"))


def _search(k: int, width: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        for graph in index.itertuples() if len(queries) else ():
            vectors = np.frombuffer(graph.vectors).reshape(graph.nodes, -1)
            unit, sizes = _unit(vectors), layer_sizes(graph.nodes)
            flat, layers = np.frombuffer(graph.links, np.int32), []
            for size in sizes:
                links = min(size, LINKS * (2 if size == sizes[-1] else 1))
                layers.append(flat[:size * links].reshape(size, links))
                flat = flat[size * links:]
            ids, firsts = np.asarray(graph.ids), np.asarray(graph.firsts)
            rough = unit.astype(np.float32)
            for at in range(0, len(queries), STEP):
                part = queries.iloc[at:at + STEP]
                wanted = _unit(np.stack(part["vector"]).astype(np.float64))
                near = wanted.astype(np.float32)
                nodes, found = best_first(rough, layers[-1], near, descend(rough, layers[:-1], near),
                                          min(max(width, 2 * k + 2), graph.nodes))
                nodes, found = nodes[:, :2 * k + 2], found[:, :2 * k + 2]
                scores = (unit[nodes] * wanted[:, None, :]).sum(axis=2)
                # The first k + 1 ids of a node are enough: one may be the query's own.
                for copy in range(k + 1):
                    query, place = np.nonzero((found > -np.inf) & (firsts[nodes] + copy < firsts[nodes + 1]))
                    if not len(query):
                        break
                    parts.append(pd.DataFrame({
                        "query_id": part["id"].to_numpy()[query], "id": ids[firsts[nodes[query, place]] + copy],
                        "score": scores[query, place]}))
        best = pd.concat(parts[1:] or parts)
        best = best[best["query_id"] != best["id"]].sort_values(["score", "id"], ascending=[False, True], kind="stable")
        return best.groupby("query_id").head(k)
    return search


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, query_id: str = "id", vector: str = "vector",
            width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest indexed rows found for every query: query_id, rank, id, score (the cosine).

    Rows with the query's own id are no candidates; ties go to smaller ids; with fewer
    candidates all that are found are returned.  Queries only meet vectors of their length.
    Unusable queries have no result, and of queries with equal ids the largest vector counts.
    A larger ``width`` finds more of the true neighbours and takes longer.
    """
    kind = queries.schema[query_id].dataType.simpleString()
    row_kind = index.schema["ids"].dataType.elementType.simpleString()
    queries = queries.select(column(query_id).alias("id"), usable_vector(column(vector)).alias("vector")).where(
        "id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    key = ["length", "shard", "block"]
    dealt = (queries.withColumn("length", F.size("vector"))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (graphs.groupBy(*key).cogroup(dealt.groupBy(*key))
             .applyInPandas(_search(k, width), f"query_id {kind}, id {row_kind}, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
