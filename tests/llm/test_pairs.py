"""Similarity searches against brute force. All texts and vectors are made up for the tests."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.operators.components import components
from shelfscope.llm.contamination import contamination
from shelfscope.llm.line_dedup import without_repeated_lines
from shelfscope.llm.near_copies import _signatures, near_copies
from shelfscope.llm.neighbours import nearest

DOCS = "doc_id long, text string, id string, band int"     # the last two clash with inner names


LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(rng, n):
    return [rng.choice("alpha beta gamma delta omega sigma kappa zeta été ñu".split()) + str(rng.randrange(60)) for _ in range(n)]


def edited(rng, text, n):
    text = list(text)
    for at in rng.sample(range(len(text)), n):
        text[at] = "new" + str(rng.randrange(10**6))
    return text


def shingles(text):
    w = (text or "").translate(LOWER).split()       # only A-Z have lower case here
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def groups(sets):
    """The first position of each position's group of similar sets."""
    least = list(range(len(sets)))
    for _ in sets:
        for i, j in itertools.combinations(range(len(sets)), 2):
            if least[i] != least[j] and similar(sets[i], sets[j]):
                least = [min(least[i], least[j]) if x in (least[i], least[j]) else x for x in least]
    return least


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = words(rng, 90)
    copies = [" ".join(edited(rng, base, rng.randrange(6))) for _ in range(25)]
    other = [" ".join(words(rng, rng.randrange(1, 80))) for _ in range(12)]
    return copies + other + [copies[0].replace("a", "A"), None, "", "  \n", "one two", "one  TWO", "x" * 50_000]


def test_near_copies_match_brute_force(spark, texts):
    rows = near_copies(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)).collect()
    sets = [shingles(t) for t in texts]
    expected = groups(sets)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in range(len(texts))}


def test_near_copies_hash_a_large_batch_in_parts():
    rng = random.Random(5)
    texts = [None, "", *(" ".join(words(rng, 20_000)) for _ in range(24))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    parts = list(_signatures(iter([batch])))
    assert len(parts) > 2 and [i for part in parts for i in part["doc_id"].to_pylist()] == list(range(len(texts)))
    alone = [row for i in range(len(texts)) for part in _signatures(iter([batch.slice(i, 1)])) for row in part.to_pylist()]
    assert [row for part in parts for row in part.to_pylist()] == alone


def test_near_copies_of_repeated_and_missing_rows(spark):
    rows = [(5, "a b c d e f", "", 0), (5, "a b c d e f", "", 0), (None, "a b c d e f", "", 0), (None, None, "", 0)]
    found = near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [
        ("5", "5", True), ("5", "5", True), ("None", "5", False), ("None", "None", True)]
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(6)
    base = [words(rng, 40) for _ in range(3)]
    lines = [" ".join(edited(rng, rng.choice(base), rng.randrange(3))) for _ in range(40)] + ["too short", "Too  short", "short too", "one two three four"] * 2 + ["one", " "] * 2
    rng.shuffle(lines)
    docs = ["\n".join(lines[i:i + 4]) for i in range(0, len(lines), 4)]
    found = without_repeated_lines(spark.createDataFrame(
        [(i, t, "x", 1) for i, t in enumerate(docs)] + [(98, None, "", 0), (99, "", "", 0)], DOCS)).collect()
    sets = [shingles(line) for line in lines]
    gone = {i for i in range(len(lines)) if any(similar(sets[i], earlier) for earlier in sets[:i])}
    expected = {d: "\n".join(lines[i] for i in range(4 * d, min(4 * d + 4, len(lines))) if i not in gone) for d in range(len(docs))}
    assert {r.doc_id: r.text for r in found} == expected | {98: None, 99: ""}
    assert sum(r.n_removed for r in found) == len(gone) > 20
    assert without_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_lines_linked_only_by_a_later_one_stay(spark):
    line = [f"w{i}" for i in range(60)]
    texts = [" ".join(part) for part in (line[8:], line[:-8], line)]
    assert [similar(shingles(texts[i]), shingles(texts[j])) for i, j in ((0, 1), (0, 2), (1, 2))] == [False, True, True]
    found = without_repeated_lines(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0, 1: 0, 2: 1}


def test_contamination_needs_thirteen_shared_words(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = [
        (1, "x y " + " ".join(f"W{i}," for i in range(3, 16)) + " z", "", 0),     # 13 words in other case and punctuation
        (2, " ".join(f"w{i}" for i in range(12)) + " z", "", 0),                    # only 12
        (3, "so Été Noir here", "", 0), (4, "so été noir here", "", 0), (5, None, "", 0), (5, None, "", 0)]
    bench = [(10, item), (9, "Été noir"), (8, None), (7, "...")]
    found = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(bench, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found.collect()) == [
        (1, 16, 13, 1, True), (2, 13, 0, 0, False), (3, 4, 2, 1, True), (4, 4, 0, 0, False),
        (5, 0, 0, 0, False), (5, 0, 0, 0, False)]


def test_components_of_a_long_chain(spark):
    order = list(range(40))
    random.Random(1).shuffle(order)
    found = components(spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in order} | {100: 100, 101: 100}


def test_nearest_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24))
    vectors[500:900] = vectors[500]     # one vector many times
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] + [1.0] * 23)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    stored = vectors.astype(np.float32).astype(float)
    right = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((stored - stored[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], [distance[r.vec_id] for r in mine])
        right += len(set(true) & {r.vec_id for r in mine})
    assert len(found) == 150 and right >= 135
