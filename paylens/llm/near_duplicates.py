"""Near-duplicate documents by min-max hashing.

Every permutation of a document's shingles keeps two values, its smallest and
its largest, so a signature costs half the hash evaluations of plain MinHash.
Bands of the signature propose candidates and the full shingle sets decide.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.components import connected_components
from paylens.llm.shingles import shingle_sets
from paylens.llm.storage import written

# 84 permutations give 168 values in 28 bands of 6: two documents with a
# similarity of 0.8 share a band with probability 1 - (1 - 0.8 ** 6) ** 28 = 0.9998.
PERMUTATIONS = 84
BAND_ROWS = 6
# Rows of a group are compared in square cells of about this many rows a side.
BLOCK_ROWS = 512
# Followers compared with one copy of their leader's text.
LINKS_PER_COPY = 1000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest, then the largest value of a shingle set under every permutation."""
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        permuted = _FACTORS[:, None] * short[None, i:i + 2048] + _SHIFTS[:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def _band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = (rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(len(rows), dtype=np.uint64)
    return ((keys ^ (keys >> np.uint64(31))) * _BAND_FACTORS[0]).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a digest of the whole set, band keys and one byte per signature value."""
    def sign(batches):
        for batch in batches:
            sizes, digests, bands, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                if len(shingles):
                    signature = min_max_signature(shingles)
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    bands.append(_band_keys(signature))
                    sketches.append((signature >> np.uint32(12)).astype(np.uint8).tobytes())
                else:
                    digests.append(None)
                    bands.append(None)
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary")


def leader_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of documents to the leader they are compared with, by full shingle sets.

    ``texts`` has ``node``, ``leader`` (null: none) and ``text``. A leader's text
    is sent once per ``LINKS_PER_COPY`` followers, and its set is made once for them.
    """
    leaders = texts.filter("leader is not null").groupBy("leader").agg(
        F.ceil(F.count("*") / LINKS_PER_COPY).alias("copies"))
    leaders = written(leaders, "near-duplicates")
    followers = texts.join(leaders, "leader").select(
        "leader", F.pmod(F.xxhash64("node"), "copies").alias("copy"), F.lit(1).alias("follows"), "node", "text")
    first = texts.join(leaders.withColumnRenamed("leader", "name"), F.col("node") == F.col("name")).select(
        F.col("name").alias("leader"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"),
        F.lit(0).alias("follows"), "node", "text")

    def compare(batches):
        place, led = None, []
        for batch in batches:
            keep, places = [], zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for here, follows, own in zip(places, batch.column(2).to_pylist(), shingle_sets(batch.column(4), words)):
                if here != place:
                    place, led = here, []
                if not follows:
                    # More than one where rows repeat the leader's id.
                    led.append(own)
                keep.append(bool(follows) and any(_similar(own, other, percent) for other in led))
            yield batch.select(["node", "leader"]).filter(pa.array(keep, pa.bool_()))

    return first.union(followers).repartition("leader", "copy").sortWithinPartitions("leader", "copy", "follows") \
        .mapInArrow(compare, "node long, leader long").select(F.col("node").alias("a"), F.col("leader").alias("b"))


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
    return shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared)


def _groups(batches, keys: int):
    """Rows of equal leading columns, from batches sorted by them."""
    rest = None
    for batch in batches:
        frame = batch.to_pandas()
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        names = list(frame.columns[:keys])
        change = (frame[names] != frame[names].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(change)
        for begin, end in zip(starts[:-1], starts[1:]):
            yield frame.iloc[begin:end]
        rest = frame.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


def _likely_families(frame, least_equal: float, percent: int):
    """Rows of a cell that look similar to a row of another component, each with the first row of its family."""
    order = frame.sort_values("root", kind="stable")
    ids, roots, sizes = (order[name].to_numpy() for name in ("node", "root", "n_shingles"))
    sketch = np.frombuffer(b"".join(order["sketch"]), dtype=np.uint8).reshape(len(order), -1)
    family, alike = np.arange(len(ids)), np.zeros(len(ids), dtype=bool)
    for i in range(len(ids)):
        later = np.arange(np.searchsorted(roots, roots[i], side="right"), len(ids))
        later = later[100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])]
        later = later[(sketch[later] == sketch[i]).mean(axis=1) >= least_equal]
        if len(later):
            alike[i] = alike[later] = True
            joined = np.unique(np.append(family[later], family[i]))
            family[np.isin(family, joined)] = joined[0]
    return ids[alike], ids[family[alike]]


def _cell_links(frame, words: int, percent: int):
    """Links between the components of a cell, by full sets; components already joined by one are skipped."""
    sets = list(shingle_sets(pa.array(frame["text"], pa.string()), words))
    ids, group = frame["node"].to_numpy(), np.unique(frame["root"], return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    vocabulary, code = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes)[:-1])
    present = np.zeros(len(vocabulary), dtype=bool)
    # Members of the largest component meet the others as those are compared with all.
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        present[code[starts[i]:starts[i] + sizes[i]]] = True
        shared = np.add.reduceat(present[code], starts, dtype=np.int64)
        present[:] = False
        for j in np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared)):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield ids[i], ids[j]


def _cells(people: DataFrame, percent: int) -> DataFrame:
    """The bounded cells in which rows meet all others of their group that may be as similar as ``percent``.

    ``people`` has ``group``, ``node``, its component ``root`` and ``n_shingles``.
    Groups of a single component are left out. A group too large for a cell is
    cut into overlapping ranges of set sizes, as similar sets are of similar
    size. Rows outside a range's largest component then meet all others, so a
    large component is never compared with itself.
    """
    open_groups = written(people.groupBy("group").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members"))
        .filter("low < high").select("group", "members"), "near-duplicates")
    # Sizes whose ratio allows the similarity are at most one level apart.
    level = F.floor(F.log("n_shingles") / (1.0001 * math.log(100 / min(percent, 99))))
    ranged = people.join(open_groups, "group").withColumn("range", F.explode(
        F.when(F.col("members") > BLOCK_ROWS, F.array(level, level + 1)).otherwise(F.array(F.lit(0).cast("long")))))
    counts = ranged.groupBy("group", "range", "root").agg(F.count("*").alias("members")).groupBy("group", "range").agg(
        F.max_by("root", F.struct("members", "root")).alias("largest"),
        F.ceil(F.sum("members") / BLOCK_ROWS).alias("columns"),
        F.ceil((F.sum("members") - F.max("members")) / BLOCK_ROWS).alias("rows")).filter("rows > 0")
    placed = ranged.select("group", "range", "node", "root").join(written(counts, "near-duplicates"), ["group", "range"])
    own_row, own_column = (F.pmod(F.xxhash64("node"), count) for count in ("rows", "columns"))

    def along(count: str, cell) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), cell)

    outside = along("columns", lambda column: F.struct(own_row.alias("row"), column.alias("column")))
    everyone = along("rows", lambda row: F.struct(row.alias("row"), own_column.alias("column")))
    cells = F.when(F.col("root") == F.col("largest"), everyone).otherwise(F.array_union(outside, everyone))
    return placed.select("group", "range", F.explode(cells).alias("cell"), "node", "root") \
        .select("group", "range", "cell.row", "cell.column", "node", "root")


def _compared(cells: DataFrame, compare) -> DataFrame:
    """The links that ``compare`` finds in every cell."""
    keys = ["group", "range", "row", "column"]

    def links(batches):
        for cell in _groups(batches, len(keys)):
            found = list(compare(cell))
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(links, "a long, b long")


def remaining_links(members: DataFrame, sketches: DataFrame, roots: DataFrame, texts: DataFrame, words: int,
                    percent: int) -> DataFrame:
    """Links between different components that share a bucket.

    Sketches no more than five standard errors below the threshold make families
    of likely links, whose full texts are then compared. So no list of pairs is made.
    """
    share = percent / 100
    least_equal = share - 5 * (share * (1 - share) / (2 * PERMUTATIONS)) ** 0.5

    def with_roots(people: DataFrame) -> DataFrame:
        return people.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    buckets = with_roots(members.select(F.col("band").alias("group"), "node", "n_shingles"))
    likely = _compared(_cells(written(buckets, "near-duplicates"), percent).join(sketches, "node").select(
        "group", "range", "row", "column", "node", "root", "n_shingles", "sketch"),
        lambda cell: zip(*_likely_families(cell, least_equal, percent)))
    families = connected_components(likely).withColumnRenamed("root", "group")
    people = with_roots(families.join(sketches.select("node", "n_shingles"), "node"))
    return _compared(_cells(written(people, "near-duplicates"), percent).join(texts.select("node", "text"), "node").select(
        "group", "range", "row", "column", "node", "root", "text"), lambda cell: _cell_links(cell, words, percent))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Documents are linked when their sets of lower-cased ``words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable over links) and
    ``kept`` (true for that smallest id), one row per input row.

    Equal sets are linked by their digest, so copies cost one row each. Texts
    that are null or hold no words are linked with nothing. Rows that repeat an
    id are judged by their own text; a row without an id belongs to its
    copies' group and is kept only if no copy has an id. Other columns are ignored.
    """
    signed = written(signatures(docs, words), "near-duplicates")
    classes = written(signed.filter("digest is not null").groupBy("digest")
                      .agg(F.min("doc_id").alias("node")), "near-duplicates")
    bands = signed.filter("digest is not null").join(
        classes.withColumnRenamed("digest", "class"),
        (F.col("digest") == F.col("class")) & (F.col("doc_id") == F.col("node"))) \
        .select("node", "n_shingles", "sketch", "bands").dropDuplicates(["node", "n_shingles", "sketch"])
    bands = written(bands, "near-duplicates")

    sketches = bands.select("node", "n_shingles", "sketch")
    members = bands.select("node", "n_shingles", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")) \
        .filter("leader < last").select("band", "leader")
    members = written(members.join(written(leaders, "near-duplicates"), "band"), "near-duplicates")
    # Everyone is first compared with the leader it shares most buckets with.
    leader = F.when(F.col("leader") < F.col("node"), F.col("leader"))
    candidates = members.groupBy("node", leader.alias("leader")).agg(F.count("*").alias("bands")).groupBy("node").agg(
        F.max_by("leader", F.struct(F.col("leader").isNotNull(), "bands", -F.col("leader"))).alias("leader"))
    # The only time that all texts move. Candidates grow with the documents, so they are never broadcast.
    texts = written(docs.select(F.col("doc_id").alias("node"), "text").hint("merge").join(candidates, "node"),
                    "near-duplicates")
    links = written(leader_links(texts, words, percent), "near-duplicates")
    roots = connected_components(links)
    rest = written(remaining_links(members, sketches, roots, texts, words, percent), "near-duplicates")
    if not rest.isEmpty():
        roots = connected_components(links.union(rest))

    groups = classes.join(roots, "node", "left") \
        .select("digest", F.coalesce("root", "node").alias("root"))
    found = signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every near-duplicate group, with all its columns.

    Every row is judged by its own text, whether its id is missing or repeated,
    so a repeated row of a kept document is dropped too. The row with the
    smallest id stays, one without an id only if no other has one. Rows whose
    text is null or holds no words are near no other row and all stay.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                   "near-duplicates")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), words, percent)
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    members = written(groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row"), "near-duplicates")
    kept = members.groupBy("component_id").agg(first.alias("row")).select("row")
    # Mostly few rows, and written, so that Spark knows their size and leaves the documents where they are.
    dropped = written(members.select("row").join(kept, "row", "left_anti"), "near-duplicates")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
