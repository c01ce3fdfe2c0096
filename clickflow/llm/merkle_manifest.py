"""A Merkle tree over the rows of a dataset, with a proof for each of them.

A row's digest is a leaf. The leaves of a source form a tree, and the roots of the sources, the
subroots, form another, whose root stands for the whole dataset. In a tree, runs of ``FANOUT``
consecutive nodes become one parent until a single node is left.

On every level nodes find their siblings by an equijoin with computed sibling places: their own place
with the slot shifted by 1, 2 and so on within the run (an exclusive or if runs are pairs). Rows in slot 0 then
give the parents. Only digests are shuffled, never texts, and a join key has one node, so a large source is no hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.ranks import with_places
from clickflow.session import ensure_checkpoint_dir

FANOUT = 16


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value's UTF-8 length, a colon and the value, or a dash for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to along a ``path`` of :func:`with_proofs`."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _runs(asking: DataFrame, nodes: DataFrame, fanout: int, keep: Column) -> DataFrame:
    """``(tree, run, place, size, kept, run_nodes)``: every node of ``asking`` with all of its run, itself too, in order."""
    place, shift = F.col("place"), F.col("shift")
    other = place.bitwiseXOR(shift) if fanout == 2 else place - place % fanout + (place % fanout + shift) % fanout
    pairs = asking.select("tree", "place", "size", keep.alias("kept"), F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("shift"))
    pairs = pairs.select("tree", "place", "size", F.when(shift == 0, F.col("kept")).alias("kept"), other.alias("other")).where("other < size")
    found = pairs.join(nodes.select("tree", F.col("place").alias("other"), F.unhex("digest").alias("digest")), ["tree", "other"])
    # Dealt by run, rows are ready to be joined with their parents as well.
    found = found.withColumn("run", F.floor(place / fanout)).repartition("tree", "run")
    return found.groupBy("tree", "run", "place").agg(
        F.first("size").alias("size"), F.first("kept", ignorenulls=True).alias("kept"), F.sort_array(F.collect_list(F.struct("other", "digest"))).alias("run_nodes"))


def _hex(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: F.lower(F.hex(node["digest"]))), "")


def tree_levels(leaves: DataFrame, fanout: int = FANOUT) -> list[DataFrame]:
    """The nodes ``(tree, place, size, digest)`` of each level, from ``leaves`` up; a tree's last level has size 1."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        nodes = levels[-1].where("size > 1")
        runs = _runs(nodes.where(F.col("place") % fanout == 0), nodes, fanout, F.lit(None))
        levels.append(runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
                                  F.sha2(_hex(F.col("run_nodes")), 256).alias("digest")).checkpoint())
        most = -(-most // fanout)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "digest") for level in levels])


def _paths(levels: list[DataFrame], roots: DataFrame, keep: Column, fanout: int) -> DataFrame:
    """``(tree, place, kept, top, path)`` of all leaves; ``roots(tree, top, path)`` says how each tree's root goes on."""
    parents = None
    for depth, level in reversed(list(enumerate(levels))):
        held = F.lit(None).cast("int") if depth else keep
        found = level.where("size = 1").select("tree", "place", held.alias("kept")).join(roots, "tree")
        if parents is not None:
            nodes, beside = level.where("size > 1"), lambda test: _hex(F.filter("run_nodes", test))
            step = F.struct(beside(lambda node: node["other"] < F.col("place")).alias("before"),
                            beside(lambda node: node["other"] > F.col("place")).alias("after"))
            upper = parents.select("tree", F.col("place").alias("run"), "top", F.col("path").alias("rest"))
            found = found.unionByName(_runs(nodes, nodes, fanout, held).join(upper, ["tree", "run"]).select(
                "tree", "place", "kept", "top", F.concat(F.array(step), "rest").alias("path")))
        parents = found.checkpoint() if depth else found
    return parents


def with_proofs(rows: DataFrame, source: str = "source", order: str = "doc_id", digest: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to ``rows``, whose column ``digest`` holds their leaves.

    A source's leaves follow each other by ``order`` (nulls first, ties by digest); sources do by the
    bytes of their names, null first. ``path`` lists for each level the digests before and after the
    row's own node in its run, up to the root. Repeated rows are leaves of their own. Columns of
    the three names are replaced, others kept; an empty table has no tree and stays empty.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.drop("subroot", "root", "path")
    # An equals sign before each name sets a source without a name apart from the null one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    kept = rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"))
    leaves = with_places(kept, "tree", ["key", "digest"]).checkpoint()
    levels = tree_levels(leaves, fanout)
    subroots = with_places(_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"]).checkpoint()
    upper = tree_levels(subroots, fanout)
    root = _roots(upper).select("tree", F.col("digest").alias("top"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    sources = _paths(upper, root, F.struct("name", "digest"), fanout).select(
        F.col("kept.name").alias("tree"), F.struct(F.col("kept.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path").checkpoint()
    return _paths(levels, sources, F.col("row"), fanout).select("kept.*", "top.*", "path")
