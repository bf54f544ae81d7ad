"""Merkle manifest of a table of documents, and proofs that a row belongs to it.

Every row is a leaf: the digest of its fields. Within a group (by default the
language) leaves ascend by id, and runs of eight nodes are joined into one until
one is left; the groups' last nodes, in order of the group, are joined the same
way into the root. A manifest stores each node as a record from its digest to
its children's digests, one folder of records per level.

A proof is read off by descent from the root: the digits of a leaf's rank in
base eight name the child to take at each level, and the digests of the other
children are collected on the way. Leaves below one node share the descent to
it, so a level costs one join with its records and not one per leaf. Reversed,
the collected segments fold any digest up to a root, which equals the stored
root only for the untouched row.

Defined results: a null field counts as "-", so it differs from an empty text;
rows without a group form one of their own, before all others; rows without an
id come first; rows that repeat an id are leaves of their own, in order of their
digests; an empty table has no root and no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored

#: Nodes joined into one: three binary digits of the rank.
DIGIT_BITS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column | str) -> Column:
    """Digest of a row: each field as its size in bytes, a colon and its value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


@dataclass
class Manifest:
    """``leaves``: the carried columns with leaf, tree, rank and size (of the
    tree). ``levels``: records (digest, children) from the leaves' parents up.
    ``tops``: each tree's last node. ``root_levels`` and ``root``: the same above the trees."""

    leaves: DataFrame
    levels: list[DataFrame]
    tops: DataFrame
    root_levels: list[DataFrame]
    root: DataFrame


def _ranked(rows: DataFrame, group: str | None, order: list[str]) -> DataFrame:
    """``rows`` with tree (the number of their group), rank in it and its size.

    Rows are dealt by range and sorted in each part; the places in a part and
    the parts' counts give exact ranks, however many rows one group has.
    """
    keys = ([group] if group else []) + order
    row = F.monotonically_increasing_id()
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.shiftright(row, 33).alias("_part"), row.bitwiseAND(F.lit((1 << 33) - 1)).alias("_place")), "ranked")
    name = F.col(group) if group else F.lit(0)
    # At most one row per part and group boundary, so these windows stay small.
    runs = placed.groupBy("_part", name.alias("_group")).agg(F.min("_place").alias("_first"), F.count("*").alias("_count"))
    sizes = runs.groupBy("_group").agg(F.sum("_count").alias("size"))
    sizes = sizes.withColumn("tree", F.row_number().over(Window.orderBy("_group")).cast("long") - 1)
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_count").over(before), F.lit(0)) - F.col("_first")).drop("_first", "_count").alias("r")
    runs = runs.join(sizes.alias("s"), F.col("r._group").eqNullSafe(F.col("s._group"))).select("_part", "r._group", "_before", "size", "tree")
    return (placed.withColumn("_name", name).join(runs.withColumnRenamed("_part", "_run"), (F.col("_part") == F.col("_run")) & F.col("_name").eqNullSafe(F.col("_group")))
            .withColumn("rank", F.col("_place") + F.col("_before")).drop("_part", "_place", "_name", "_run", "_group", "_before"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Join nodes (tree, rank, size, digest) level by level. Returns the records
    of each level and the last node of every tree with its depth."""
    levels, depth = [], 0
    tops = nodes.filter("size = 1").select("tree", "digest", F.lit(0).alias("depth"))
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        depth += 1
        child = F.struct((F.col("rank") % (1 << DIGIT_BITS)).alias("digit"), "digest")
        joined = nodes.filter("size > 1").groupBy("tree", F.shiftright("rank", DIGIT_BITS).alias("rank")).agg(
            F.max("size").alias("size"), F.transform(F.array_sort(F.collect_list(child)), lambda c: c["digest"]).alias("children"))
        nodes = stored(joined.select(
            "tree", "rank", F.ceil(F.col("size") / (1 << DIGIT_BITS)).alias("size"), "children",
            F.sha2(F.array_join("children", ""), 256).alias("digest")), "manifest-level")
        levels.append(nodes.groupBy("digest").agg(F.first("children").alias("children")))
        tops = tops.union(nodes.filter("size = 1").select("tree", "digest", F.lit(depth)))
        most = -(-most // (1 << DIGIT_BITS))
    return levels, tops


def write_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "lang", id_col: str = "doc_id",
                   carried: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``docs``; groups should be few, like languages. ``carried`` names further columns that the
    leaves keep, for example the digests of a later copy of the rows."""
    leaves = stored(docs.select(F.col(id_col).alias("id"), F.col(group).alias("group"), leaf_digest(*fields).alias("leaf"),
                                *[c.alias(n) for n, c in (carried or {}).items()]), "leaves")
    leaves = stored(_ranked(leaves, "group", ["id", "leaf"]), "ranked-leaves")
    levels, tops = _climb(leaves.select("tree", "rank", "size", F.col("leaf").alias("digest")))
    tops = stored(tops, "tree-tops")
    # Trees are numbered in the order of their groups; the root joins them in that order.
    root_levels, root = _climb(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.lit(tops.count()).alias("size"), "digest"))
    return Manifest(leaves, levels, tops, root_levels, root)


def _descend(frontier: DataFrame, records: DataFrame) -> DataFrame:
    """From nodes (tree, rank, digest, path, subroot) to their children; each
    child's path gets the digests before and after it as one more segment."""
    children = frontier.join(records, "digest").select("tree", "rank", "path", "subroot", "children", F.posexplode("children").alias("digit", "child"))
    return children.select("tree", (F.shiftleft("rank", DIGIT_BITS) + F.col("digit")).alias("rank"), F.col("child").alias("digest"),
                           _extended(F.col("digit")).alias("path"), "subroot")


def _extended(digit: Column) -> Column:
    before = F.array_join(F.slice("children", F.lit(1), digit), "")
    after = F.array_join(F.slice("children", digit + 2, F.size("children")), "")
    return F.concat(F.col("path"), F.array(F.struct(before.alias("before"), after.alias("after"))))


def proofs(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """Every leaf (or those whose id is in the first column of ``wanted``) with
    subroot, root and path: the digests beside the way from the root to the leaf."""
    leaves = manifest.leaves
    if wanted is not None:
        ids = wanted.select(F.col(wanted.columns[0]).alias("_id")).distinct()
        leaves = leaves.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    start = manifest.root.first()
    top = manifest.root.select("tree", F.lit(0).cast("long").alias("rank"), "digest",
                               F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.lit(None).cast("string").alias("subroot"))
    for records in reversed(manifest.root_levels):
        top = _descend(top, records)
    tops = manifest.tops.select("tree", "depth").join(top.select(F.col("rank").alias("tree"), "digest", "path", F.col("digest").alias("subroot")), "tree")

    # A tree of one leaf ends here; those of fewer levels join the descent further down.
    found = leaves.filter("size = 1").join(tops.select("tree", "path", "subroot"), "tree")
    frontier = None
    for depth in range(len(manifest.levels), 0, -1):
        entering = tops.filter(F.col("depth") == depth).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path", "subroot")
        frontier = entering if frontier is None else frontier.union(entering)
        if wanted is not None:
            asked = leaves.select("tree", F.shiftright("rank", DIGIT_BITS * depth).alias("rank")).distinct()
            frontier = frontier.join(asked, ["tree", "rank"], "left_semi")
        if depth > 1:
            frontier = _descend(frontier, manifest.levels[depth - 1])
    if frontier is not None:
        parents = frontier.join(manifest.levels[0], "digest").select("tree", F.col("rank").alias("_above"), "path", "subroot", "children")
        below = leaves.filter("size > 1").withColumn("_above", F.shiftright("rank", DIGIT_BITS)).join(parents, ["tree", "_above"])
        found = found.unionByName(below.withColumn("path", _extended((F.col("rank") % (1 << DIGIT_BITS)).cast("int"))).drop("children", "_above"))
    return found.withColumn("root", F.lit(start["digest"] if start else None))


def folded(digest: Column, path: str = "path") -> Column:
    """The root that ``digest`` leads to along a leaf's path."""
    return F.aggregate(F.reverse(path), digest, lambda node, step: digest_of(step["before"], node, step["after"]))


def proof_digest(path: str = "path") -> Column:
    """Digest of all siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(F.reverse(path), lambda step: F.concat(step["before"], step["after"])), ""), 256)
