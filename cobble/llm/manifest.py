"""A Merkle manifest of a dataset: one hash for the whole, and for each row the proof that it belongs.

Rows are hashed into leaves, each group's leaves into a tree, and the groups' roots
into one more tree. A proof holds the hashes beside the way from a leaf to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobble.operators.joins import broadcast_if_small
from cobble.operators.ranking import global_row_number, group_positions
from cobble.session import checkpointed

# Levels of a tree built at once, by the task that has all leaves of a subtree.
LEVELS = 8

# Tables of proof segments up to this size are broadcast.
BROADCAST_BYTES = 32 << 20

# The tree over the groups' roots; groups count from 0.
TOP = -1


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values. Their lengths keep them apart; ``-`` stands for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def height(leaves: Column) -> Column:
    """Levels above so many leaves: the binary digits of one less, none for a single leaf."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def parents(level: Column) -> Column:
    """The level above: a hash of every two neighbours, or of the last one alone."""
    def parent(i: Column) -> Column:
        return F.sha2(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256)

    return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1)), parent)


def subtrees(nodes: DataFrame) -> DataFrame:
    """Nodes ``(tree, height, at, digest, row)`` of one level in aligned blocks, with the levels above as arrays ``a0`` to ``a8``."""
    block = F.shiftright("at", LEVELS).alias("block")
    out = nodes.groupBy("tree", "height", block).agg(F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("members"))
    out = out.withColumn("a0", F.col("members.digest"))
    for k in range(LEVELS):
        out = out.withColumn(f"a{k + 1}", parents(F.col(f"a{k}")))
    return out


def sibling(level: Column, i: Column) -> Column:
    """The hash beside node ``i``, behind L or R for its side; empty if there is none."""
    beside = F.get(level, i.bitwiseXOR(F.lit(1)))
    return F.coalesce(F.concat(F.when(i % 2 == 1, "L").otherwise("R"), beside), F.lit(""))


def besides(level: Column) -> Column:
    return F.transform(level, lambda _, i: sibling(level, i))


def above(tree: Column, tall: Column, level: Column, at: Column, top: int) -> list[Column]:
    """Where a node at ``level`` is kept: a group's root is a leaf of the top tree, and the last root is nowhere."""
    inside = level < tall
    outside = (tree != TOP) & F.lit(top > 0)
    return [F.when(inside, tree).when(outside, TOP).cast("long").alias("up_tree"), F.when(inside, level).when(outside, 0).cast("int").alias("up_level"),
            F.when(inside, at).when(outside, tree).cast("long").alias("up_at")]


def build(nodes: DataFrame, tallest: int, top: int) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Trees over ``nodes``: the lowest blocks, links ``(tree, level, at, path, up_...)`` of all nodes, roots ``(tree, digest)``."""
    lowest, links, roots, base = None, [], [], 0
    while True:
        blocks = subtrees(nodes)
        lowest = blocks if lowest is None else lowest
        for k in range(LEVELS):
            made = blocks.filter(F.col("height") > base + k).select(
                "tree", "height", F.lit(base + k).alias("level"), F.posexplode(besides(F.col(f"a{k}"))).alias("i", "beside"), "block")
            made = made.withColumn("at", F.shiftleft("block", LEVELS - k) + F.col("i"))
            links.append(made.select("tree", "level", "at", F.array("beside").alias("path"),
                                     *above(F.col("tree"), F.col("height"), F.col("level") + 1, F.shiftright("at", 1), top)))
        done = F.coalesce(*(F.when(F.col("height") == base + k, F.get(f"a{k}", F.lit(0))) for k in range(LEVELS + 1)))
        tops = checkpointed(blocks.select("tree", "height", F.col("block").alias("at"), F.get(f"a{LEVELS}", F.lit(0)).alias("digest"), done.alias("root"), F.lit(None).cast("int").alias("row")))
        roots.append(tops.filter("root IS NOT NULL").select("tree", F.col("root").alias("digest")))
        base += LEVELS
        if base >= tallest:
            return lowest, links, reduce(DataFrame.unionByName, roots)
        nodes = tops.filter("root IS NULL").drop("root")


def jump(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with their paths carried on from the nodes that they have reached."""
    on = links.select(F.col("tree").alias("up_tree"), F.col("level").alias("up_level"), F.col("at").alias("up_at"), F.col("path").alias("more"),
                      *(F.col(f"up_{c}").alias(f"next_{c}") for c in ("tree", "level", "at")))
    joined = rows.join(on, ["up_tree", "up_level", "up_at"], "left").withColumn("path", F.concat("path", F.coalesce("more", F.array().cast("array<string>"))))
    return joined.drop("more", "up_tree", "up_level", "up_at").withColumnsRenamed({f"next_{c}": f"up_{c}" for c in ("tree", "level", "at")})


def merkle_manifest(rows: DataFrame, leaf: Column, group_col: str, id_col: str, keep: list[str] | None = None) -> DataFrame:
    """``(keep..., leaf, subroot, root, proof)`` for each row.

    ``leaf`` is the row's hash, ``subroot`` that of its group, ``root`` that of all.
    Within a group the leaves stand in order of ``id_col``, ties by hash; groups
    stand in order of their value; NULL comes first. Two neighbours make a node, and
    the last one of an odd number makes one alone. ``proof`` lists the hash beside
    each node from the leaf to the root, behind L or R for its side, empty where a
    node is alone. ``keep`` names the columns to return, ``id_col`` by default.

    Every node first holds the hash beside it and its parent. Joining the nodes with
    themselves doubles the distance they know the way for, until the leaves,
    which are joined with each of these tables, reach the root. Only the nodes
    that a later join can meet are kept. An empty table gives no rows.
    """
    keep = keep or [id_col]
    rows = rows.select(F.struct(F.col(group_col).alias("value")).alias("group"), F.col(id_col).alias("id"), leaf.alias("digest"), F.struct(*keep).alias("row"))
    placed = group_positions(rows, "group", [F.col("id").asc_nulls_first(), F.col("digest")], "at")
    groups = global_row_number(placed.groupBy("group").agg(F.count("*").alias("n")), [F.col("group")], "tree")
    groups = checkpointed(groups.select("group", (F.col("tree") - 1).alias("tree"), height(F.col("n")).alias("height")))
    count, tallest = groups.agg(F.count("*"), F.coalesce(F.max("height"), F.lit(0))).first()
    top = max(count - 1, 0).bit_length()
    leaves = placed.join(broadcast_if_small(groups, materialize=False), "group").select("tree", "height", "at", "digest", "row")
    lowest, links, subroots = build(leaves, tallest, top)
    subroots = checkpointed(subroots)
    _, top_links, roots = build(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(top).alias("height"), F.col("tree").alias("at"), "digest", F.lit(None).cast("int").alias("row")), top, top)
    root = roots.first()

    # Leaves start with the hash beside them; those that are their group's root have none.
    tall, zero = F.col("height"), F.lit(0)
    members = lowest.select("tree", "height", "block", "a0", F.posexplode("members").alias("i", "member"))
    beside = F.when(tall > 0, F.array(sibling(F.col("a0"), F.col("i")))).otherwise(F.array().cast("array<string>"))
    at = F.col("member.at")
    ways = members.select("tree", "member.row", "member.digest", beside.alias("path"),
                          *above(F.col("tree"), tall, F.when(tall > 0, 1).otherwise(zero), F.when(tall > 0, F.shiftright(at, 1)).otherwise(at), top))
    links = reduce(DataFrame.unionByName, [*links[1:], *top_links])
    distance = 1
    while distance <= tallest + top:
        links = checkpointed(links.filter((F.col("tree") == TOP) | (F.col("level") % distance == 0)))
        few = BROADCAST_BYTES // (100 + 70 * distance)
        links = broadcast_if_small(links, few, materialize=False)
        ways = jump(ways, links)
        links = jump(links, links)
        distance *= 2
    ways = ways.join(broadcast_if_small(subroots.withColumnRenamed("digest", "subroot"), materialize=False), "tree")
    return ways.select("row.*", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).cast("string").alias("root"), F.col("path").alias("proof"))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that ``leaf`` leads to along ``proof``: the manifest's own only if the row is unchanged."""
    def up(node: Column, beside: Column) -> Column:
        other = F.substring(beside, 2, 64)
        return F.sha2(F.when(beside.startswith("L"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)
