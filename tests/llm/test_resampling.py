"""Importance resampling against a plain Python version, on small made-up documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import resampling
from tillroll.llm.resampling import long_crc32, resample

# Columns whose names the operator uses itself must not disturb it.
SCHEMA = "doc_id long, text string, score string, bucket int, n int"


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def _buckets(text):
    words = _words(text)
    return [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def _expected(documents, target, percent=25):
    source, wanted = Counter(), Counter()
    for _, text in documents:
        source.update(_buckets(text))
    for text in target:
        wanted.update(_buckets(text))
    all_source, all_wanted = sum(source.values()) + 10000, sum(wanted.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted)))
    rows = []
    for i, text in documents:
        found = _buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long = sorted((r for r, (_, text) in zip(rows, documents) if len(_words(text)) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long[: percent * len(long) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("slice_bytes, run_words", [(resampling.SLICE_BYTES, resampling.RUN_WORDS), (300, 7)])
def test_draw_matches_plain_version(spark, monkeypatch, slice_bytes, run_words):
    monkeypatch.setattr(resampling, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(resampling, "RUN_WORDS", run_words)
    rng = random.Random(3)
    vocabulary = ["the", "Of", "größe", "x1", "Жук", "a" * 1030, "b" * 1000, "c" * 30, "漢字"]
    text = lambda n: "".join(rng.choice(vocabulary[:5] if rng.random() < 0.9 else vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    documents = [(i, text(rng.choice((3, 19, 20, 40)))) for i in range(60)]
    documents += [(100, None), (101, ""), (102, "word"), (103, " .,! "), (104, "d" * 5000 + " " + "e" * 2049), (105, documents[3][1]), (105, documents[3][1])]
    target = [text(30), None, "the of the"]
    table = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in documents], SCHEMA).repartition(4)
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(documents, target)


def test_draw_from_and_for_nothing(spark):
    table = spark.createDataFrame([(1, "one two " * 20, "", 0, 0)], SCHEMA)
    assert resample(table.limit(0), table).count() == 0
    assert [r.rank for r in resample(table, table.limit(0), percent=100).collect()] == [1]


def test_folded_checksums():
    for size in (0, 1, 3, 1023, 1024, 1025, 1027, 4096, 5000):
        content = random.Random(size).randbytes(size)
        assert long_crc32(np.frombuffer(content, np.uint8)) == zlib.crc32(content)
