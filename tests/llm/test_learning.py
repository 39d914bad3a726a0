"""Resampling, spelling variants, text quality and page alignment. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import main_text, neighbours, quality, resampling, spelling

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_brute_force(spark, longest):
    pick = random.Random(7)
    texts = [" ".join(pick.choices(["Red", "blue", "Éa", "x1", "tea", "q" * 300], k=pick.randrange(12))) for _ in range(60)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(100, None), (101, ""), (102, "... !"), (5, texts[5])]
    target = [("blue tea",), (None,), ("tea",)]
    bucket = lambda text: [zlib.crc32(f.encode()) % 50 for f in runs(text, longest)[1]]
    s, t = (Counter(b for text in side for b in bucket(text)) for side in ([d[1] for d in docs], [d[0] for d in target]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected = []
    for i, text in docs:
        h = int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in bucket(text))
        expected.append([i, len(bucket(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long = sorted((r for r, d in zip(expected, docs) if len(runs(d[1], 1)[0]) >= 4), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(long[:30 * len(long) // 100]):
        row[4] = place + 1
    found = resampling.resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame(target, "text string"),
                                percent=30, shortest=4, longest_run=longest, buckets=50, seed=1)
    assert sorted(map(str, map(list, found.collect()))) == sorted(map(str, expected))


def test_resampling_of_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.resample(none, none).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len, reverse=True)
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_spelling_variants_match_brute_force(spark):
    pick = random.Random(3)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(1, 7))) for _ in range(200)} | {"a" * 60, "a" * 61}
    rows = [(w,) for w in words for _ in range(pick.choice([1, 1, 2, 6, 40]))]
    n = Counter(w for w, in rows)
    kept = [w for w in n if len(w) >= 2]
    others = {w: [o for o in kept if near(w, o)] for w in kept}
    best = {w: min(others[w], key=lambda o: (-n[o], o), default=None) for w in kept}
    form = {w: b if b and n[b] >= 3 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling.variants(spark.createDataFrame(rows, "word string"), shortest=2, fewest=1, times=3)
    assert sorted(map(tuple, found.collect())) == sorted(
        (w, form[w], root(w), n[w], len(others[w]), n[form[w]] if form[w] else None) for w in kept)


def test_spelling_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Été, ABC-d"), (3, "Été, ABC-d")], DOCS)
    assert sorted(r.word for r in spelling.words_of(docs, 2).collect()) == ["abc", "abc", "Été", "Été"]
    assert spelling.variants(spelling.words_of(docs)).count() == 0


def test_quality_on_held_out_texts(spark):
    pick = random.Random(8)

    def text(good):
        words = ["".join(pick.choices("abcdeimnorst", k=pick.randrange(2, 9))) for _ in range(40)]
        return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], DOCS)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:200]] + [(250, None), (7, None)], "doc_id long, good int")
    model = quality.train(docs, labels)
    scored = {r.doc_id: r for r in quality.score(docs, model).collect()}
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored.values())
    assert np.mean([(scored[i].score > 0.5) == bool(good) for i, _, good in rows[200:]]) > 0.95
    assert quality.train(docs, labels.where("good = 1")) is None


def lcs(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


@pytest.mark.parametrize("bits", [1 << 26, 12])
def test_alignment_is_a_longest_common_subsequence(monkeypatch, bits):
    monkeypatch.setattr(main_text, "TABLE_BITS", bits)
    pick = random.Random(1)
    for _ in range(500):
        a, b = ([pick.randrange(5) for _ in range(pick.randrange(12))] for _ in "ab")
        found = main_text.aligned(a, b)
        rest = iter(b)
        assert found == sorted(set(found)) and len(found) == lcs(a, b) and all(a[i] in rest for i in found)


def test_markup_of_words_and_names():
    page = '<article><p class="share-price">lab</label>el<script>x</script>s</p></article><div class="cookie-banner">no</div>'
    assert main_text.text_lines(page) == [("labels", True)]


def test_neighbours_among_almost_equal_vectors(spark):
    rng = np.random.default_rng(2)
    near_one = np.ones(8) + rng.normal(size=(450, 8)) * 1e-9
    rows = [(i, v.tolist()) for i, v in enumerate([*near_one, *rng.normal(size=(150, 8))])] + [(0, near_one[0].tolist())]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.count() == 60


def test_checksums_of_all_lengths():
    values = [b"", b"a", b"abc", b"xyz", b"q" * 1000, bytes(range(256))]
    assert list(resampling.checksums(pa.array(values, pa.large_binary()))) == [zlib.crc32(v) for v in values]
