"""The columns that the jobs derive, against plain Python versions on tables with null, empty and repeated texts."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from tillroll.llm import jobs

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, source):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_secret_columns(spark, source, texts):
    patterns = {
        "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+",
        "hex": r"[0-9a-f]+",
    }
    long_enough = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
    for r in jobs.secret_spans(spark, source).collect():
        found = [(m.start(), i, m.end(), k) for i, k in enumerate(patterns) for m in re.finditer(patterns[k], texts[r.doc_id]) if long_enough[k](m)]
        counts = tuple(sum(k == kind for *_, k in found) for kind in patterns)
        listed = ",".join(f"{k}:{start}:{end}" for start, _, end, k in sorted(found))
        assert ((r.n_assign, r.n_access, r.n_hex), r.base_sha256) == (counts, _sha(listed)), r.doc_id
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_contamination_columns(spark, source, texts):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{source}/benchmark.parquet").collect():
        words = re.findall(WORD, _lower(item.text or "")) if item.item_id is not None else []
        for at in range(max(1, len(words) - 9)) if words else []:
            windows[tuple(words[at : at + 10])].add(str(item.item_id))
    lengths = {len(w) for w in windows}
    for r in jobs.benchmark_contamination(spark, source).collect():
        words, hit, items = re.findall(WORD, _lower(texts[r.doc_id])), set(), set()
        for n in lengths:
            for at in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= owners
        assert tuple(r)[1:] == (len(words), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit)), r.doc_id


def test_language_columns(spark, source, texts):
    rows = jobs.predicted_languages(spark, source).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id]))


def test_pipeline_packs_what_its_stages_keep(spark, source, texts):
    packed = corpus_pipeline.run(spark, source)
    sequences = defaultdict(list)
    for r in packed.select("doc_id", "sequence_id", "offset", "length").collect():
        assert texts[r.doc_id]
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 4096
