"""Documents dealt to shards by a tree of regions, racks and shards.

A document descends the tree. At each level every child draws a number from the hash of its
name and the document's id, divided by the child's weight, and the smallest draw wins: a child
gets its share of the weight, whatever the other documents are. When a weight changes, only
rows into or out of that child's subtree move; draws among the others stay as they were.
So a shard that opens a region of its own takes rows from all others and gives none away. One
that joins a rack draws rows to the rack, where they spread over its shards.

Defined results: documents without an id share one shard; repeated ids share theirs; a null text
has no bytes; an empty table gives no rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.ordering import number_within

ROW_OVERHEAD = 16
_CHILDREN = "map<string, array<struct<name: string, weight: double>>>"


def even_tree(n_shards: int, racks: int = 2, shards: int = 4) -> list[tuple[int, int, int, float]]:
    """(region, rack, shard, weight) of ``n_shards`` shards that fill racks and regions in turn."""
    return [(i // (racks * shards), i // shards % racks, i, 1.0) for i in range(n_shards)]


def place(key: Column, tree: Sequence[tuple[int, int, int, float]]) -> Column:
    """The shard of a key. Subtrees weigh as much as their shards together."""
    weights: dict[tuple, float] = defaultdict(float)
    for region, rack, shard, weight in tree:
        for name in ((region,), (region, rack), (region, rack, shard)):
            weights[name] += weight
    children = defaultdict(list)
    for name, weight in sorted(weights.items()):
        children["/".join(map(str, name[:-1]))].append({"name": "/".join(map(str, name)), "weight": weight})
    known = F.from_json(F.lit(json.dumps(children)), _CHILDREN)

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(child["name"], key), 11) + 0.5) / 2.0 ** 53
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in range(3):
        node = F.array_min(F.transform(F.element_at(known, node), draw))["name"]
    return F.element_at(F.split(node, "/"), -1).cast("int")


def assign(documents: DataFrame, tree: Sequence[tuple[int, int, int, float]],
           grown: Sequence[tuple[int, int, int, float]] | None = None, *, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """One row per document: its id, ``size`` in bytes, ``text_crc32``, ``shard``, the ``slot`` there
    by ascending id, and with another tree the ``grown_shard`` that it would have in that one."""
    key, body = F.col(doc_id), F.coalesce(F.col(text), F.lit(""))
    later = place(key, grown) if grown else F.lit(None).cast("int")
    rows = documents.select(key.alias("doc_id"), (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
                            F.crc32(body.cast("binary")).alias("text_crc32"), place(key, tree).alias("shard"),
                            later.alias("grown_shard"))
    return number_within(rows, "shard", ["doc_id", "text_crc32"], "slot")


def shard_documents(spark, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Deal the ``documents`` table to 40 shards, and show which rows one more shard would take."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    placed = assign(docs, even_tree(n_shards), even_tree(n_shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
