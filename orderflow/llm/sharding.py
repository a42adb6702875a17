"""K-d tree partitioning of documents into shards of near-equal bytes.

A node that must become several shards is split along its widest metadata
dimension at the weighted median of its bytes, or at the matching share where the
shard count is odd. Each dimension is an order: the scaled value first, a hash of
the id behind it. So a value that a third of all rows share can still be cut
anywhere.

The driver holds only the tree, which has one node fewer than there are shards.
Splits are found with histograms of fixed size over the stored metadata.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.workspace import Workspace

RECORD_BYTES = 8
#: Histogram cells of a node in one pass.
CELLS = 1024
#: A split may miss its target by this share of a shard.
TOLERANCE = 1e-3
#: Documents numbered together within a shard.
SLOT_ROWS = 4000
_SCALE = 1 << 30


@dataclass
class Node:
    """A cell of the tree: its first shard, how many shards it becomes, and once
    split, the dimension and the first key that goes right."""

    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    children: tuple[Node, Node] | None = None


def _leaf(node: Node, keys: list[str]) -> Column:
    """The first shard of the unsplit cell that a row lies in."""
    if node.children is None:
        return F.lit(node.first)
    left, right = (_leaf(child, keys) for child in node.children)
    return F.when(F.col(keys[node.dimension]) < node.cut, left).otherwise(right)


def _by_node(values: dict[int, object], kind: str) -> Column:
    cells = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.element_at(cells, F.col("node")).cast(kind)


def _orders(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """Every dimension as one long: 30 bits of the scaled value, 32 of a hash."""
    numeric = [d for d in dimensions if isinstance(docs.schema[d].dataType, T.NumericType)]
    ends = docs.agg(F.lit(0), *[f(F.col(d).cast("double")) for d in numeric for f in (F.min, F.max)]).first()
    tie = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 << 32))
    orders = []
    for d in dimensions:
        if d in numeric:
            low, high = ends[1 + 2 * numeric.index(d)], ends[2 + 2 * numeric.index(d)]
            step = (_SCALE - 1) / (high - low) if low is not None and high > low else 0.0
            place = F.coalesce((F.col(d).cast("double") - F.lit(low or 0.0)) * step, F.lit(0.0)).cast("long")
        else:  # equal values lie together; their order has no meaning
            place = F.pmod(F.xxhash64(F.col(d).cast("string")), F.lit(_SCALE))
        orders.append(F.shiftleft(place, 32) + tie)
    return orders


def _split(rows: DataFrame, root: Node, open_nodes: list[Node], keys: list[str]) -> None:
    """Split the open nodes at their weighted medians, all in the same passes."""
    placed = rows.withColumn("node", _leaf(root, keys))
    wanted = [F.col("node").isin([n.first for n in open_nodes])]
    ranges = [f(k) for k in keys for f in (F.min, F.max)]
    seen = {r[0]: r for r in placed.filter(*wanted).groupBy("node").agg(F.sum("size"), *ranges).collect()}
    low, high, before, target, slack = {}, {}, {}, {}, {}
    for node in open_nodes:
        stats = seen.get(node.first, [0] * (2 + len(ranges)))
        widths = [stats[3 + 2 * i] // (1 << 32) - stats[2 + 2 * i] // (1 << 32) for i in range(len(keys))]
        node.dimension = max(range(len(keys)), key=widths.__getitem__)
        low[node.first], high[node.first] = stats[2 + 2 * node.dimension], stats[3 + 2 * node.dimension] + 1
        before[node.first] = 0
        target[node.first] = stats[1] * (node.shards // 2) / node.shards
        slack[node.first] = TOLERANCE * stats[1] / node.shards
    todo = {node.first: node for node in open_nodes}
    while todo:
        key = F.coalesce(*[F.when(F.col("node") == n.first, F.col(keys[n.dimension])) for n in todo.values()])
        width = {n: max(1, -(-(high[n] - low[n]) // CELLS)) for n in todo}
        inside = placed.select("node", "size", key.alias("key")).filter(F.col("node").isin(list(todo)))
        inside = inside.filter((F.col("key") >= _by_node({n: low[n] for n in todo}, "long"))
                               & (F.col("key") < _by_node({n: high[n] for n in todo}, "long")))
        offset = F.col("key") - _by_node({n: low[n] for n in todo}, "long")
        cells = inside.withColumn("offset", offset).withColumn("width", _by_node(width, "long"))
        cells = cells.groupBy("node", F.expr("offset div width").alias("cell"))
        found: dict[int, list] = {n: [] for n in todo}
        for row in cells.agg(F.sum("size"), F.min("key"), F.max("key")).collect():
            found[row[0]].append(row[1:])
        for n, node in list(todo.items()):
            total = before[n]
            node.cut = high[n]
            for _, size, least, most in sorted(found[n]):
                if total + size >= target[n]:
                    if size <= slack[n] or least == most:
                        node.cut = most + 1 if total + size - target[n] <= target[n] - total else least
                        del todo[n]
                    else:
                        low[n], high[n], before[n] = least, most + 1, total
                    break
                total += size
            else:
                del todo[n]
    for node in open_nodes:
        left = node.shards // 2
        node.children = Node(node.first, left), Node(node.first + left, node.shards - left)


def kd_shards(docs: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    A document takes the UTF-8 bytes of its text plus ``RECORD_BYTES``; null texts
    are empty. ``dimensions`` are metadata columns, numbers or anything that casts
    to text; nulls of a dimension lie together. Repeated rows with the same id
    stay together, as nothing tells them apart.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the place
    in the shard, counted from 0 without gaps.
    """
    space = Workspace(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + RECORD_BYTES).cast("long")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), *[F.col(d).alias(f"by_{d}") for d in dimensions],
    )
    rows = space.store(rows, "sizes")
    orders = _orders(rows, [f"by_{d}" for d in dimensions])
    keys = [f"order_{i}" for i in range(len(orders))]
    rows = rows.select("doc_id", "size", "text_crc32", *[o.alias(k) for o, k in zip(orders, keys)])
    rows = space.store(rows, "orders")
    space.drop("sizes")

    root = Node(0, shards)
    open_nodes = [root] if shards > 1 else []
    while open_nodes:
        _split(rows, root, open_nodes, keys)
        open_nodes = [child for node in open_nodes for child in node.children if child.shards > 1]

    groups = max(1, rows.count() // (shards * SLOT_ROWS))
    rows = rows.select("doc_id", "size", "text_crc32", _leaf(root, keys).alias("shard"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"))
    return numbered(rows, space)


def numbered(rows: DataFrame, space: Workspace) -> DataFrame:
    """Number the rows of each shard without gaps: rows are counted per part, and
    only the parts' totals are summed up in order."""
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = "coalesce(sum(n) over (partition by shard order by part rows between unbounded preceding and 1 preceding), 0)"
    starts = space.store(counts.selectExpr("shard", "part", f"{before} as first"), "starts")
    within = "row_number() over (partition by shard, part order by doc_id, text_crc32) - 1"
    rows = rows.selectExpr("*", f"{within} as place").join(starts, ["shard", "part"])
    return rows.selectExpr("doc_id", "size", "text_crc32", "shard", "first + place as slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, split by length, source,
    language and id. Shard sizes are the law, so growing by a shard has no plan."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed = kd_shards(docs, 24, ["n_chars", "source", "lang", "doc_id"])
    return placed.selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' as law", "shard", "slot", "cast(null as int) as grown_shard"
    )
