"""Resampling, repeated passages and hard negatives against brute-force versions, with odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blightwatch.llm import hard_negatives, repeated_passages, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "river stone Cloud amber field quiet north lamp Éclair glass winter copper 42 signal harbor meadow".split()


def _text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_words int, windows string")


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)], len(words)


def _buckets(text):
    return [zlib.crc32(f.encode()) % 10_000 for f in _features(text)[0]]


def test_resampling_matches_brute_force(spark):
    rows = [(i, _text(i, 5 + i % 60)) for i in range(1, 150)]
    rows += [(200, None), (201, ""), (202, "..."), (203, "one"), (204, "same " * 70_000), (205, _text(1, 6)), (None, _text(3, 40))]
    target = [(1, "quiet river, quiet north"), (2, None), (3, _text(9, 30))]
    found = resampling.resample(spark, _docs(spark, rows), _docs(spark, target)).collect()

    source, wanted = (Counter(b for _, t in table for b in _buckets(t)) for table in (rows, target))
    all_source, all_wanted = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in range(10_000)}
    expected = {}
    for i, text in rows:
        buckets = _buckets(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(buckets), weight, score, None]
    able = sorted((-expected[i][2], i) for i, t in rows if i is not None and _features(t)[1] >= 20)
    for place, (_, i) in enumerate(able[: 25 * len(able) // 100], 1):
        expected[i][3] = place
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected
    assert len(found) == len(rows)


def test_resampling_of_empty_tables_and_repeated_rows(spark):
    assert resampling.resample(spark, _docs(spark, []), _docs(spark, [])).count() == 0
    text = _text(1, 30)
    twice = resampling.resample(spark, _docs(spark, [(1, text)] * 4), _docs(spark, []), percent=50).collect()
    assert sorted((r["rank"] or 9 for r in twice)) == [1, 2, 9, 9]


def test_totals_on_bit_planes_are_exact():
    draw = np.random.default_rng(5)
    gains = draw.integers(-20_000, 20_000, resampling.BUCKETS)
    counts = draw.integers(0, 3, resampling.BUCKETS) * draw.integers(0, 1 << 20, resampling.BUCKETS)
    planes = resampling.bit_planes(gains, 16)
    assert resampling.exact_total(counts, planes) == int(counts @ gains)
    assert resampling.exact_total(counts * 0, planes) == 0


def _without_repeats(rows, width=13):
    seen = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for k in range(len(words) - width + 1) if i is not None else ():
            key = tuple(words[k : k + width])
            seen[key] = min(i, seen.get(key, i))
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - width + 1) if i is not None else ():
            if seen[tuple(words[k : k + width])] < i:
                gone[k : k + width] = [True] * width
        expected.append((str(i), len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return sorted(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_passages_match_brute_force(spark, monkeypatch, partitions):
    monkeypatch.setattr(repeated_passages, "SETTLED", 5_000)
    passage, other = _text(1000, 60), _text(1001, 14)
    rows = [(i, f"{_text(i, i % 30)}\n{passage}\t {_text(i + 500, 20)}") for i in range(1, 60)]
    rows += [(60, f"{other} {other} {passage}"), (61, f"{passage} {other}{' ' * 50}"), (62, other.upper()), (63, "a" * 100_000)]
    rows += [(70, "same " * 30_000), (71, "same " * 40), (72, "same " * 12), (73, None), (74, ""), (75, " \n"), (0, _text(1, 1))]
    rows += [(None, passage), (-5, _text(9, 200)), (80, _text(9, 200)), (81, passage), (81, passage), (81, f"{passage} {other}")]
    docs = _docs(spark, rows).repartition(partitions)
    found = repeated_passages.remove_repeated_passages(spark, docs).collect()
    assert sorted((str(r.doc_id), r.n_words, sum(g.end - g.start for g in r.removed), r.kept_text) for r in found) == _without_repeats(rows)
    for row in found:
        # maximal: removed intervals neither touch nor overlap
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:], strict=False))


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(spark, _docs(spark, [])).count() == 0


def test_scores_by_residues_are_exact():
    draw = np.random.default_rng(3)
    for width, size in ((1, 3), (64, 300), (64, 30_000_000), (1000, 1_000_000)):
        a, b = draw.integers(-size, size + 1, (5, width)), draw.integers(-size, size + 1, (9, width))
        assert (hard_negatives.exact_scores(a, b) == a.astype(object) @ b.T.astype(object)).all()


def _mined(rows, anchors):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for i, v, label in usable:
        if i in anchors:
            scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, w, other in usable if j != i)
            for place, (minus, positive, _) in enumerate([s for s in scored if s[2] == label][:5], 1):
                near = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus]
                found |= {(i, positive, rank, j, -minus, -score, place) for rank, (score, j, _) in enumerate(near[:3], 1)}
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in draw.integers(-3, 9, 6) / 8], int(draw.integers(0, 4))) for i in range(300)]
    rows += [(300 + i, rows[10][1], i % 3) for i in range(20)]
    rows += [(400, None, 1), (401, [1.0, None] * 3, 1), (402, [float("nan")] * 6, 1), (403, [float("inf")] * 6, 2), (404, [1.0] * 6, None)]
    rows += [(405, [], 1), (406, [0.5, 0.5], 2), (None, [1.0] * 6, 2), (407, [0.0] * 6, 3)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string").repartition(5)
    anchors = set(range(0, 420, 9)) | {402, 404, 405, 406, 407}
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    found = hard_negatives.hard_negatives(spark, table, table.where(F.col("vec_id").isin(*anchors))).collect()
    assert {tuple(r) for r in found} == _mined(rows, anchors)
    assert len({tuple(r) for r in found}) == len(found)


def test_hard_negatives_of_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(spark, empty, empty).count() == 0
