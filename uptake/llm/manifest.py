"""A Merkle manifest of a corpus: one root digest for all documents, and a proof for each of them.

Documents of a language are the leaves of a tree in the order of their ids; the roots of the languages
are the leaves of one more tree. Two neighbouring nodes are hashed into one, and a last node without a
neighbour alone. Leaves are kept in blocks of neighbours. A block can derive all nodes below its own top,
so its documents need only the nodes beside the path from there to the root. The block asks for those
once and writes out the proof of each document.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import work_dir
from uptake.sources.sinks import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Leaves of a block, as a power of two.
BLOCK_BITS = 10
#: What stands before and after a node when it is hashed into the next one, from the leaf up.
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes in front, or '-' for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all nodes of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""), 256)


def fold(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and so many levels above them."""
    rows = [nodes]
    for _ in range(levels):
        below = rows[-1]
        rows.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return rows


def height(leaves: int) -> int:
    return (leaves - 1).bit_length()


def missing_nodes(places: range, leaves: int, upto: int) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that, with the leaves at ``places``, lead up to level ``upto``."""
    wanted = []
    first, last = places[0], places[-1]
    for level in range(upto):
        count = -(-leaves >> level)
        wanted += [(level, place) for place in {first ^ 1, last ^ 1} if not first <= place <= last and place < count]
        first, last = first >> 1, last >> 1
    return wanted


def leaf_blocks(leaves: DataFrame, group: str | None, order: list[str], bits: int = BLOCK_BITS) -> DataFrame:
    """tree, leaves, block and rows: the rows of ``leaves`` in blocks of neighbours, a tree per ``group``.

    Leaves are sorted across all tasks and numbered from the counts of each task, so a group that holds most
    rows is never in one task. ``tree`` ascends with ``group``, null first.
    """
    keys = [group] if group else []
    ordered = leaves.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # the number holds the task in its upper bits and the place within the task below
    numbered = materialize(ordered.select(
        F.monotonically_increasing_id().alias("at"), (F.col(group) if group else F.lit(0)).alias("group"),
        F.struct(*leaves.columns).alias("row")), work_dir(leaves.sparkSession, "ordered-leaves"))
    task = F.shiftright("at", 33).alias("task")
    runs = numbered.groupBy(task, "group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("group")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each task and group in it
    runs = runs.select(F.col("task").alias("of_task"), F.col("group").alias("of_group"), "first",
                       F.min("first").over(tree).alias("tree"), F.sum("n").over(tree).alias("leaves"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    same = (task == F.col("of_task")) & F.col("group").eqNullSafe(F.col("of_group"))
    placed = numbered.join(runs, same).select(
        "tree", "leaves", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "row")
    blocks = placed.groupBy("tree", "leaves", F.shiftright("place", bits).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "row"))).alias("rows"))
    return materialize(blocks.withColumn("rows", F.col("rows.row")), work_dir(leaves.sparkSession, "leaf-blocks"))


def _folded(blocks: DataFrame, level: int, bits: int) -> DataFrame:
    """The nodes above ``blocks`` of digests: tree, leaves, level, place and digest.

    Of the leaves' own blocks only the top is kept, as a block can derive the rest again.
    """
    def folded(batches):
        for batch in batches:
            rows = []
            for tree, leaves, block, digests in zip(*(column.to_pylist() for column in batch.columns)):
                levels = fold(digests, min(bits, height(leaves) - level))
                for up, nodes in enumerate(levels):
                    if up == len(levels) - 1 or level and up:
                        rows += [(tree, leaves, level + up, (block << bits - up) + i, node) for i, node in enumerate(nodes)]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                zip(*rows) if rows else [[]] * 5, [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()])],
                ["tree", "leaves", "level", "place", "digest"])

    return blocks.select("tree", "leaves", "block", "digests").mapInArrow(
        folded, "tree long, leaves long, level int, place long, digest string")


def upper_nodes(blocks: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Every node from the tops of ``leaf_blocks`` up to the roots. Each round goes up ``bits`` levels."""
    root = work_dir(blocks.sparkSession, "tree-nodes")
    nodes = found = materialize(_folded(blocks.withColumn("digests", F.col("rows.leaf")), 0, bits), root)
    top = height(blocks.agg(F.max("leaves")).first()[0] or 1)
    for level in range(bits, top, bits):
        below = nodes.where((F.col("level") == level) & (F.col("leaves") > 1 << level)).groupBy(
            "tree", "leaves", F.shiftright("place", bits).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("digests"))
        nodes = materialize(_folded(below.withColumn("digests", F.col("digests.digest")), level, bits), root)
        found = found.unionByName(nodes)
    return found


def tree_roots(nodes: DataFrame) -> DataFrame:
    """tree and leaf: the root of each tree."""
    return nodes.where("leaves <= shiftleft(1L, level)").select("tree", F.col("digest").alias("leaf"))


def proofs(blocks: DataFrame, nodes: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """tree, row and proof of every leaf in ``blocks``."""
    def asked(batches):
        for batch in batches:
            rows = []
            for tree, leaves, block in zip(*(column.to_pylist() for column in batch.columns)):
                places = range(block << bits, min(leaves, block + 1 << bits))
                rows += [(tree, block, level, place) for level, place in missing_nodes(places, leaves, height(leaves))]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                zip(*rows) if rows else [[]] * 4, [pa.int64(), pa.int64(), pa.int32(), pa.int64()])],
                ["tree", "block", "level", "place"])

    def expanded(batches):
        for batch in batches:
            for i, (tree, leaves, block, digests, given) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:-1]))):
                known = {(node["level"], node["place"]): node["digest"] for node in given or ()}
                top = height(leaves)
                for level, nodes in enumerate(fold(digests, min(bits, top))):
                    known |= {(level, (block << bits >> level) + j): node for j, node in enumerate(nodes)}
                first = block << bits
                path = [(level, place >> level) for place in range(first, first + len(digests)) for level in range(top)]
                steps = pa.StructArray.from_arrays([
                    pa.array([known[level, at - 1] if at % 2 else "" for level, at in path], pa.string()),
                    pa.array(["" if at % 2 else known.get((level, at + 1), "") for level, at in path], pa.string())],
                    ["left", "right"])
                ends = pa.array(range(0, len(path) + 1, top) if top else [0] * (len(digests) + 1), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array([tree] * len(digests), pa.int64()), batch.columns[-1][i:i + 1].flatten(),
                    pa.ListArray.from_arrays(ends, steps)], ["tree", "row", "proof"])

    wanted = blocks.select("tree", "leaves", "block").mapInArrow(asked, "tree long, block long, level int, place long")
    given = wanted.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"]).groupBy(
        "tree", "block").agg(F.collect_list(F.struct("level", "place", "digest")).alias("given"))
    row = blocks.schema["rows"].dataType.elementType.simpleString()
    return blocks.join(given, ["tree", "block"], "left").select(
        "tree", "leaves", "block", F.col("rows.leaf"), "given", "rows").mapInArrow(
        expanded, f"tree long, row {row}, proof {PROOF}")


def document_proofs(docs: DataFrame, also: tuple[str, ...] = (), bits: int = BLOCK_BITS) -> DataFrame:
    """Per document: doc_id, leaf, subroot (of its language), root, proof, and the columns named in ``also``.

    Nulls are told apart from empty texts, documents without a language form the first tree, and a
    repeated row is a leaf of its own. Columns outside ``FIELDS`` aren't hashed.
    """
    spark = docs.sparkSession
    leaves = materialize(docs.select("lang", "doc_id", leaf_digest(*map(F.col, FIELDS)).alias("leaf"), *also),
                         work_dir(spark, "leaves"))
    blocks = leaf_blocks(leaves, "lang", ["doc_id", "leaf"], bits)
    nodes = upper_nodes(blocks, bits)
    subroots = leaf_blocks(tree_roots(nodes), None, ["tree"], bits)
    top = upper_nodes(subroots, bits)
    root = tree_roots(top).first()
    # a row per language, which Spark sends to every task while it is small
    languages = materialize(proofs(subroots, top, bits).select(
        "row.tree", F.col("row.leaf").alias("subroot"), F.col("proof").alias("above")), work_dir(spark, "languages"))
    return proofs(blocks, nodes, bits).join(languages, "tree").select(
        "row.doc_id", "row.leaf", "subroot", F.lit(root and root.leaf).cast("string").alias("root"), F.concat("proof", "above").alias("proof"),
        *[F.col("row")[name].alias(name) for name in also])
