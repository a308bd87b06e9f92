"""Mixing sources to target weights by dependent rounding.

A source that should fill more or less of the mix than it holds takes each
document a fractional number of times. The whole copies are certain. The
fractions are rounded in pairs: words move at random from one document to the
other until one of them is in or out completely, so what a source takes in all
never changes. Each bounded block of documents leaves one open fraction, and
blocks of these are rounded again until every source has a single one left. That
one meets a block held back for it, whose documents make up for its rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.ordering import numbered
from paylens.llm.quality_cascade import bound
from paylens.llm.storage import written

# Open fractions rounded together, about.
BLOCK_ROWS = 64
# Equal documents listed by one row before they are spread.
LISTED_ROWS = 10_000
_ITEM = ["doc_id", "size", "rows", "copies", "mass"]
_SOURCE = ["source", "source_size", "target"]


def word_count(text: Column) -> Column:
    """Words of a text, parted by spaces and U+0009 to U+000D (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with the ``target`` each source should fill of the sum of all sizes.

    Sources in the order of their code points, null last, weigh ``weights`` in
    turn. No target is above ``most`` times its source's size; what others can't
    fill is shared again by weight.
    """
    sizes = written(sizes.withColumn("missing", F.when(F.col("source").isNull(), 1).otherwise(0))
                    .withColumn("all", F.lit(0)), "mixing")
    turn = F.array(*map(F.lit, weights))[(F.col("place") % len(weights)).cast("int")]
    sources = written(numbered(sizes, "all", ["missing", "source"]).select("source", "source_size", turn.alias("weight")),
                      "mixing")
    limit = most * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(share) > limit
        held = sources.agg(F.count_if(above), F.sum(F.when(above, limit).otherwise(0)),
                           F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        if held[0] == full or not held[2]:
            break
        full, share = held[0], (total - held[1]) / held[2]
    return sources.select("source", "source_size",
                          F.least(F.col("weight") * F.lit(share), limit.cast("double")).alias("target"))


def _chance(seed: int, *values: Column) -> Column:
    """A number from 0 up to 1 that depends on the values only."""
    return F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(1 << 40)) / float(1 << 40)


def _rounded(items: Column, seed: int) -> Column:
    """A block's items, largest first, rounded until one is ``open``; the others are ``settled``."""
    def meet(state: Column, new: Column) -> Column:
        old = state["open"]
        rise = F.least(old["size"] - old["mass"], new["mass"])
        fall = F.least(old["mass"], new["size"] - new["mass"])
        up = _chance(seed, old["doc_id"], old["size"], new["doc_id"], new["size"]) * (rise + fall) < fall
        moved = F.struct(up.alias("up"), F.when(up, rise).otherwise(-fall).alias("words"), F.when(
            up, old["size"] - old["mass"] <= new["mass"]).otherwise(
            old["mass"] <= new["size"] - new["mass"]).alias("old_done"))

        def after(move: Column) -> Column:
            # Of the two, the one that gained words is in completely, or the one that lost them is out.
            done = F.when(move["old_done"], old).otherwise(new)
            mass = F.when(move["old_done"] == move["up"], done["size"]).otherwise(0).cast("double")
            left = F.when(move["old_done"], new.withField("mass", new["mass"] - move["words"])) \
                .otherwise(old.withField("mass", old["mass"] + move["words"]))
            return F.struct(left.alias("open"),
                            F.array_append(state["settled"], done.withField("mass", mass)).alias("settled"))

        return bound(moved, after)

    start = F.struct(items[0].alias("open"), F.slice(items, 1, 0).alias("settled"))
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, meet)


def _largest_first(items: Column) -> Column:
    keyed = F.transform(items, lambda item: F.struct(item["size"].alias("size"), item.alias("item")))
    return F.transform(F.sort_array(keyed, asc=False), lambda x: x["item"])


def _is_in(item: Column) -> Column:
    return 2 * item["mass"] > item["size"]


def _words_gained(item: Column) -> Column:
    """Words that a source gains if the item changes between in and out."""
    return F.when(_is_in(item), -item["size"]).otherwise(item["size"])


def _changed(item: Column) -> Column:
    return item.withField("mass", item["size"] - item["mass"])


def _evened(last: Column, settled: Column) -> Column:
    """A source's final block with its last open item rounded, and others changed where that makes up for the error.

    From the largest down every item changes that brings the source closer to
    its target; then the two whose change together brings it closest.
    """
    def change(state: Column, item: Column) -> Column:
        words = _words_gained(item)
        better = F.abs(state["missing"] - words) < F.abs(state["missing"])
        return F.struct(F.when(better, state["missing"] - words).otherwise(state["missing"]).alias("missing"),
                        F.array_append(state["items"], F.when(better, _changed(item)).otherwise(item)).alias("items"))

    def change_two(state: Column) -> Column:
        def best_partner(item: Column, i: Column) -> Column:
            # The first partner is the item itself: it changes alone.
            return F.array_min(F.transform(F.slice(state["items"], i + 1, F.size(state["items"])), lambda other, j: F.struct(
                F.abs(state["missing"] - _words_gained(item) - F.when(j > 0, _words_gained(other)).otherwise(0)).alias("left"),
                i.alias("one"), (i + j).alias("two"))))

        return bound(F.array_min(F.transform(state["items"], best_partner)), lambda best: F.transform(
            state["items"], lambda item, i: F.when((best["left"] < F.abs(state["missing"])) & (
                (i == best["one"]) | (i == best["two"])), _changed(item)).otherwise(item)))

    missing = last["mass"] - F.when(_is_in(last), last["size"]).otherwise(0)
    start = F.struct(missing.alias("missing"), F.array(last).alias("items"))
    return bound(F.aggregate(_largest_first(settled), start, change), change_two)


def _each_row(items: DataFrame) -> DataFrame:
    """One row per document of items that stand for several equal ones, the copies dealt out evenly."""
    lists = items.withColumn("list", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(rows - 1) div {LISTED_ROWS}"))))
    # Lists of one item are spread over tasks before they are written out.
    lists = lists.repartition("doc_id", "size", "list")
    first = F.col("list") * LISTED_ROWS
    return lists.withColumn("row", F.explode(F.sequence(first, F.least(first + LISTED_ROWS, "rows") - 1))) \
        .withColumn("copies", F.expr("copies div rows") + (F.col("row") < F.col("copies") % F.col("rows")).cast("long")) \
        .select("doc_id", "size", *_SOURCE, "copies")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 13) -> DataFrame:
    """How often the mix takes every document, so that each source fills its target.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns ``doc_id``, its ``size`` in words, ``source``, ``source_size``,
    ``target`` and ``copies``, at most ``most``, one row per input row. What the
    last open document of a source would miss is made up for by others of its
    block. The same documents give the same mix, however they are partitioned.

    A null source is a source, and a null text has no words. Documents without
    words are taken, or not, like the certain part of others. Rows that repeat an id share their copies evenly.
    """
    items = written(docs.select("source", "doc_id", word_count(F.col("text")).alias("size"))
                    .groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows")), "mixing")
    sources = items.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                          F.count("*").alias("items"))
    sources = written(sources, "mixing")
    targets = source_targets(sources.select("source", "source_size"), weights, most) \
        .join(sources.select(F.col("source").alias("name"), "items"), F.col("source").eqNullSafe(F.col("name"))) \
        .select(F.col("source").alias("name"), "source_size", "target",
                F.ceil(F.col("items") / BLOCK_ROWS).alias("blocks"))
    # Few rows: one per source. Spark splits a source with very many documents where it can't broadcast them.
    targets = written(targets, "mixing")
    wanted = F.when(F.col("source_size") > 0, F.col("rows") * F.col("target") / F.col("source_size")).otherwise(0.0)
    items = items.join(targets, F.col("source").eqNullSafe(F.col("name"))) \
        .withColumn("copies", F.floor(wanted)).withColumn("mass", (wanted - F.col("copies")) * F.col("size")) \
        .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), "blocks")) \
        .select(*_SOURCE, "block", "blocks", F.struct(*_ITEM).alias("item"))
    items = written(items, "mixing")

    done = [items.filter("item.mass = 0").select(*_SOURCE, "item.doc_id", "item.size", "item.rows", "item.copies")]

    def rounded(open_items: DataFrame, last: bool) -> DataFrame:
        """One row per block with the item still open; the others of the block are done."""
        block = open_items.groupBy(*_SOURCE, "block", "blocks").agg(F.collect_list("item").alias("items"))
        found = bound(_largest_first(F.col("items")), lambda items: _rounded(items, seed))
        block = written(block.select(*_SOURCE, "block", "blocks", found.alias("found"))
                        .select(*_SOURCE, "block", "blocks", "found.*"), "mixing")
        settled = _evened(F.col("open"), F.col("settled")) if last else F.col("settled")
        done.append(block.select(*_SOURCE, F.explode(settled).alias("item")).select(
            *_SOURCE, "item.doc_id", "item.size", "item.rows",
            (F.col("item.copies") + _is_in(F.col("item")).cast("long")).alias("copies")))
        return block

    # A source's first block waits for the open items of all others, so that there is choice in evening out the end.
    ends = items.filter("item.mass > 0 and block = 0").withColumn("blocks", F.lit(1).cast("long"))
    open_items = items.filter("item.mass > 0 and block > 0") \
        .withColumn("block", F.col("block") - 1).withColumn("blocks", F.col("blocks") - 1)
    blocks = (targets.agg(F.max("blocks")).first()[0] or 1) - 1
    while blocks:
        open_items = rounded(open_items, last=False).select(
            *_SOURCE, F.expr(f"block div {BLOCK_ROWS}").alias("block"), F.col("blocks").alias("before"),
            F.ceil(F.col("blocks") / BLOCK_ROWS).alias("blocks"), F.col("open").alias("item"))
        ends = ends.unionByName(open_items.filter("before = 1").drop("before"))
        open_items = open_items.filter("before > 1").drop("before")
        blocks = -(-blocks // BLOCK_ROWS) if blocks > 1 else 0
    rounded(ends, last=True)
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return _each_row(found)
