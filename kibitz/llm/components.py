"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.llm.storage import stored
from kibitz.llm.texts import join_grouped


class UnionFind:
    """Disjoint sets whose root is their smallest member."""

    def __init__(self):
        self.parent: dict = {}

    def find(self, node):
        parent = self.parent
        root = node
        while parent.get(root, root) != root:
            root = parent[root]
        while parent.get(node, node) != root:
            parent[node], node = root, parent[node]
        return root

    def union(self, a, b) -> None:
        a, b = self.find(a), self.find(b)
        low, high = (a, b) if a < b else (b, a)
        self.parent.setdefault(low, low)
        self.parent[high] = low


def _contracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of edges by a star per component: same connections, fewer edges."""
    for batch in batches:
        sets = UnionFind()
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            sets.union(a, b)
        nodes = [n for n in sets.parent if sets.find(n) != n]
        yield pd.DataFrame({"a": nodes, "b": [sets.find(n) for n in nodes]}).astype(batch.dtypes)


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is its smallest node.

    Batches of edges are first contracted by union-find.  Then every node is
    linked to the smallest of its neighbours in turns (first from larger, then
    from smaller neighbours) until only stars around the smallest nodes are left,
    which takes a number of turns logarithmic in the longest path.  Edges with a
    null end and loops are ignored.
    """
    kind = edges.schema["a"].dataType.simpleString()
    links = edges.where("a != b").select("a", "b").mapInPandas(_contracted, f"a {kind}, b {kind}")
    links, mark = stored(links.distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        down = join_grouped(both, low, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(join_grouped(down, lowest, ["a"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .where("a != b").unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        # Unchanged links have the same count and the same combined hashes.
        before, mark = mark, links.agg(F.count("*"), *(F.bit_xor(F.xxhash64(F.lit(lane), "a", "b")) for lane in (1, 2))).first()
        if mark == before:
            break
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
