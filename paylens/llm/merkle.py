"""Merkle trees over a dataset: one per group of rows, and one over the groups.

Every level joins its nodes with themselves: a node's digest is sent to the
computed places of its siblings, and the first node of a run, which then knows
all of them, becomes the parent. The same siblings are a row's proof, with which
its digest can be folded up to the root without reading any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.ordering import numbered
from paylens.llm.storage import written

ARITY = 8
_STEP = "struct<before:binary,after:binary>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over values, each preceded by its length in bytes so that none can run into the next."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(framed, values)), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def digest_of(digests: Column) -> Column:
    """The digest of joined digests, which are hashed as hexadecimal text."""
    return F.unhex(F.sha2(hex_text(digests), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda text, digest: F.concat(text, digest))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """The nodes with ``step``, the siblings on both sides; null in a tree that has come down to one node."""
    slot = F.col("place") % ARITY
    shifted = F.transform(F.sequence(F.lit(1), F.lit(ARITY - 1)),
                          lambda offset: F.col("place") - slot + (slot + offset) % ARITY)
    siblings = nodes.filter("nodes > 1").select("tree", F.explode(shifted).alias("place"),
                                                F.struct(slot.alias("slot"), "digest").alias("sibling")) \
        .groupBy("tree", "place").agg(F.sort_array(F.collect_list("sibling")).alias("siblings"))

    def side(keep) -> Column:
        found = F.coalesce("siblings", F.array().cast("array<struct<slot:bigint,digest:binary>>"))
        return _joined(F.transform(F.filter(found, keep), lambda s: s["digest"]))

    step = F.struct(side(lambda s: s["slot"] < slot).alias("before"), side(lambda s: s["slot"] > slot).alias("after"))
    return nodes.join(siblings, ["tree", "place"], "left") \
        .withColumn("step", F.when(F.col("nodes") > 1, step)).drop("siblings")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The written levels of all trees, from their numbered leaves to each tree's root alone in the last one."""
    levels, most = [], None
    while True:
        levels.append(written(_with_siblings(nodes), "merkle"))
        if most is None:
            most = levels[0].agg(F.max("nodes")).first()[0] or 0
        if most <= 1:
            return levels
        run = F.concat("digest", "step.after")
        nodes = levels[-1].filter(F.col("place") % ARITY == 0).select(
            "tree", F.expr(f"place div {ARITY}").alias("place"),
            F.when(F.col("nodes") > 1, digest_of(run)).otherwise(F.col("digest")).alias("digest"),
            F.ceil(F.col("nodes") / ARITY).alias("nodes"))
        most = -(-most // ARITY)


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``proof``: their steps up to the root, then the ``proof`` that ``above`` has for their tree.

    Other columns of ``above`` are passed down with it.
    """
    passed = [name for name in above.columns if name not in ("tree", "proof")]
    found = above.withColumn("parent", F.lit(0).cast("long"))
    for level in reversed(levels):
        here = level.withColumn("parent", F.expr(f"place div {ARITY}")).join(found, ["tree", "parent"])
        own = F.when(F.col("step").isNotNull(), F.array("step")).otherwise(F.array().cast(f"array<{_STEP}>"))
        kept = [name for name in level.columns if name not in ("tree", "place", "step", "nodes")]
        rows = here.select("tree", "place", *kept, *passed, F.concat(own, "proof").alias("proof"))
        found = rows.select("tree", F.col("place").alias("parent"), "proof", *passed)
    return rows


def merkle_proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Every row with the ``subroot`` of its group's tree, the ``root`` over all groups, and its ``proof``.

    Rows with the same ``group`` are the leaves of one tree in ascending
    ``order``; the subroots, ordered by group, are the leaves of the last one. In
    a tree every eight neighbours become the digest of their joined digests until
    one node is left. ``proof`` lists the siblings before and after the row's
    node at every level, lowest first.

    Nulls are a group of their own, before the others, and come first in
    ``order``. Rows that are equal in both are ordered by digest. The other
    columns of ``rows`` come back as they are, in a struct ``row`` with these
    three. An empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                         F.struct("*").alias("row"))
    leaves = numbered(written(leaves, "merkle"), "tree", ["order", "digest"]).drop("order")
    levels = _levels(leaves)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _levels(numbered(written(subroots, "merkle"), "tree", ["name"]))
    root = top[-1].first()
    empty = rows.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(f"array<{_STEP}>").alias("proof"))
    above = _proofs(top, empty).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "proof")
    return _proofs(levels, above).select("row", "subroot", F.lit(bytes(root["digest"]) if root else None)
                                         .cast("binary").alias("root"), "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, step: digest_of(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof."""
    return digest_of(_joined(F.transform(proof, lambda step: F.concat(step["before"], step["after"]))))
