"""Clustering, Merkle proofs and source mixing on small made-up tables, against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import centroids, merkle, mixing
from paylens.llm.ordering import numbered

RANDOM = random.Random(11)
NAN, INF = float("nan"), float("inf")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Small whole numbers make many ties; ids repeat and can be null, and some vectors can't take part.
VECTORS = [(i, [RANDOM.randint(-2, 2) / 4 for _ in range(3)]) for i in range(200)] + [
    (5, [0.25, 0.5, 0.0]), (5, [0.25, 0.5, 0.0]), (None, [9.0, 0.1, -0.3]), (900, None), (901, [1.0, 2.0]),
    (902, [NAN, 0.0, 0.0]), (903, [0.0, INF, 0.0]), (904, [0.0, None, 0.0]), (905, [])]


def test_clusters_match_comparing_all_centroids(spark):
    frame = spark.createDataFrame(VECTORS, "vec_id long, embedding array<double>") \
        .withColumn("cluster", F.lit("extra")).repartition(5)
    found = centroids.cluster_vectors(frame, clusters=7, rounds=3, width=3, steps=10)
    rows = [(i, [int(np.floor(10 * x)) for x in v]) for i, v in VECTORS
            if v and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v)]
    points = np.array([v for _, v in rows])
    first = sorted(rows, key=lambda r: (r[0] is None, sha(f"2:{r[0]}"), r[1]))[:7]
    centres = np.array([v for _, v in first])
    for round_number in range(4):
        distance = ((points[:, None] - centres) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if round_number < 3:
            centres = np.array([points[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centres[c]
                                for c in range(7)])
    least = distance.min(axis=1)
    expected = [(rows[i][0], c, least[i], least[own == c].sum(), least.sum(), sha(",".join(map(str, centres[c]))))
                for i, c in enumerate(own)]
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(
        str((i, *map(int, numbers), digest)) for i, *numbers, digest in expected)


def test_walk_ends_before_every_centroid_is_compared():
    lists = centroids.CentroidLists(np.array([[10 * i] * 4 for i in range(50)]))
    compared = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            compared.append(int(key)) if np.isscalar(key) else None
            return super().__getitem__(key)

    lists.centroids = lists.centroids.view(Counted)
    chosen, distance = lists.nearest(np.array([[201, 199, 200, 200]]))
    assert (chosen[0], distance[0]) == (20, 2) and sorted(compared) == [19, 20, 21]


def test_clusters_of_no_vectors_and_of_too_large_ones(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(Exception, match="can't be compared exactly"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e12, 0.0])], schema), width=2).collect()


def test_places_in_groups_larger_than_a_task(spark):
    rows = [(RANDOM.choice("aaab"), RANDOM.choice([None, *range(40)])) for _ in range(500)]
    found = numbered(spark.createDataFrame(rows, "name string, value long").repartition(7), "name", ["value"]).collect()
    for name in "ab":
        mine = sorted((r["place"], -1 if r["value"] is None else r["value"]) for r in found if r["name"] == name)
        assert [place for place, _ in mine] == list(range(len(mine)))
        assert [value for _, value in mine] == sorted(value for _, value in mine)


def tree(leaves):
    """Root and every leaf's siblings, before and after it, level by level."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, node in enumerate(at):
            begin = node // 8 * 8
            proofs[i].append((leaves[begin:node], leaves[node + 1:begin + 8]))
            at[i] = node // 8
        leaves = [sha("".join(leaves[i:i + 8])) for i in range(0, len(leaves), 8)]
    return leaves[0], proofs


def test_merkle_proofs_match_a_tree_in_memory(spark):
    # Groups of one row, of a whole and a broken run, over three levels, and one that is null.
    groups = {None: 9, "": 1, "de": 8, "en": 75, "é": 65, "z": 2}
    rows = [(i, name, RANDOM.choice([None, f"text {i}"])) for i, name in
            enumerate(n for n, size in groups.items() for _ in range(size))] + [(3, "z", "again"), (None, "z", None)]
    frame = spark.createDataFrame(rows, "id long, lang string, digest string").repartition(6)
    leaf = merkle.row_digest(F.col("id"), F.col("lang"), F.col("digest"))
    found = merkle.merkle_proofs(frame.withColumn("leaf", leaf), "lang", "id", "leaf")
    found = found.select("row.id", merkle.hex_text(F.col("row.leaf")), merkle.hex_text(F.col("subroot")),
                         merkle.hex_text(F.col("root")), merkle.hex_text(merkle.proof_digest(F.col("proof"))),
                         merkle.folded(F.col("row.leaf"), F.col("proof")) == F.col("root"),
                         merkle.folded(F.lit(b"other"), F.col("proof")) == F.col("root"))

    members = defaultdict(list)
    for row in rows:
        text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
        members[row[1]].append((-1 if row[0] is None else row[0], sha(text)))
    names = sorted(members, key=lambda n: (n is not None, (n or "").encode()))
    trees = {name: tree([digest for _, digest in sorted(members[name])]) for name in names}
    root, top = tree([trees[name][0] for name in names])
    expected = []
    for name, above in zip(names, top):
        for (key, digest), proof in zip(sorted(members[name]), trees[name][1]):
            siblings = "".join("".join(before + after) for before, after in proof + above)
            expected.append((None if key < 0 else key, digest, trees[name][0], root, sha(siblings), True, False))
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, expected))


def test_merkle_trees_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, b"leaf")], "id long, lang string, leaf binary")
    row = merkle.merkle_proofs(one, "lang", "id", "leaf").first()
    assert row["subroot"] == row["root"] == b"leaf" and row["proof"] == []
    assert merkle.merkle_proofs(one.filter("false"), "lang", "id", "leaf").count() == 0


def mix_documents():
    """Sources of many, few and no words; one document repeats, and one is far longer than the rest."""
    docs = [(i, "many", "w " * RANDOM.randint(0, 60)) for i in range(700)]
    docs += [(1000 + i, None, "w " * RANDOM.randint(1, 300)) for i in range(150)]
    docs += [(2000, "few", "two words"), (2001, "few", "one"), (2002, "none", None), (2003, "none", " \t")]
    docs += [(3000, "same", "a b c d")] * 90 + [(None, "same", "a b")] * 3 + [(4000, "many", "w " * 5000)]
    return docs


def test_mix_fills_targets(spark):
    docs = mix_documents()
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("size", F.lit("extra"))
    found = [tuple(r) for r in mixing.mix_sources(frame.repartition(6)).collect()]
    again = [tuple(r) for r in mixing.mix_sources(frame.repartition(3)).collect()]
    assert sorted(map(str, found)) == sorted(map(str, again))
    sizes = [(i, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source) for i, source, text in docs]
    assert sorted(map(str, (row[:3] for row in found))) == sorted(map(str, sizes))

    held = {source: sum(size for _, size, other in sizes if other == source) for source in
            ("few", "many", "none", "same", None)}
    weights, full, total = dict(zip(held, (1, 2, 3, 1, 2))), {}, sum(held.values())
    while True:
        rest = [source for source in held if source not in full]
        share = (total - sum(full.values())) / sum(weights[source] for source in rest)
        above = {source: 3 * held[source] for source in rest if weights[source] * share > 3 * held[source]}
        if not above:
            break
        full |= above
    taken = defaultdict(int)
    for _, size, source, source_size, target, copies in found:
        assert source_size == held[source] and 0 <= copies <= 3
        assert target == pytest.approx(full.get(source, weights[source] * share))
        taken[source] += size * copies
    for source, words in taken.items():
        assert words == pytest.approx(full.get(source, weights[source] * share), rel=1e-3, abs=3)


def test_mix_takes_documents_as_often_as_their_share(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id < 1000, 'a', 'b') source", "repeat('w ', 5 + int(id % 9)) text")
    found = mixing.mix_sources(docs, weights=(1, 1)).groupBy("source", "size").agg(
        F.avg("copies"), F.first(F.col("target") / F.col("source_size"))).collect()
    assert len(found) == 18
    for _, _, mean, share in found:
        assert mean == pytest.approx(share, abs=0.15)


def test_mix_of_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
