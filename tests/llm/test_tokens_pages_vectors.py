"""Token files, packing, archives, URL rules and vector search, on small made-up rows."""

import base64
import datetime as dt
import glob
import gzip
import hashlib
import io
import os
import random
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import tokens
from tillroll.llm.link_trust import Rule, judge_urls
from tillroll.llm.packing import pack_documents
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokens import TextEncoder
from tillroll.llm.vector_search import quantize, top_k
from tillroll.llm.warc import GzipMembers, assemble_captures, read_records, write_archives

TEXTS = {
    1: "It's  a test, isn't it?\r\n\tYes...  1,234.5 été 你好 <|endoftext|> ",
    2: None,
    3: "",
    4: "word " * 9000,
    5: "\n\n A b ,c. d",
    6: "word " * 700,
}


def _tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    return path, tokenizer


@pytest.fixture()
def texts(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], "doc_id long, text string, tokens string").repartition(2)


def test_packing_places_every_token_once(texts):
    path, tokenizer = _tokenizer("word_bpe_49k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(texts, path).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in TEXTS.items():
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 4096 and total & (total - 1) == 0


def test_token_files_round_trip(spark, texts, scratch):
    path, tokenizer = _tokenizer("byte_bpe_50k.json")
    write_token_files(texts, f"{scratch}/tokens", path)
    before = 0
    for r in read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.tokens) == (before, len(ids), ids)
        before += len(ids)


def test_texts_encoded_together_match_single_ones():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path, tokenizer = _tokenizer(name)
        encoder = TextEncoder(path)
        texts = [*TEXTS.values(), " a  b \n c", "ñ ñ\u3000 ñ\xa0 b\0 d", "\n", "x" * 100 + " x"]
        for _ in range(2):
            ids, lengths = encoder.encode_all(pa.array(["cut off", *texts])[1:], 2)
            expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
            assert ids.tolist() == sum(expected, []) and lengths.tolist() == [len(x) for x in expected]
        assert encoder.encode_all(pa.array([], pa.string()), 2)[0].tolist() == []


def test_remembered_words_stay_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 3)
    path, tokenizer = _tokenizer("byte_bpe_50k.json")
    encoder, text = TextEncoder(path), "one two three four five six"
    for _ in range(2):
        assert encoder.encode_all(pa.array([text]), 2)[0].tolist() == tokenizer.encode(text).ids + [2]
        assert len(encoder) == 3


def test_gzip_members_are_read_as_one_stream():
    parts = [b"a", b"", random.Random(1).randbytes(300_000), b"b" * 5_000_000, b"c\n"]
    packed = b"\0\0".join(map(gzip.compress, parts)) + b"\0"
    assert io.BufferedReader(GzipMembers(packed)).read() == b"".join(parts)
    assert io.BufferedReader(GzipMembers(b"")).read() == b""
    with pytest.raises(EOFError):
        io.BufferedReader(GzipMembers(packed[:-9])).read()


def test_archives_round_trip(spark, scratch):
    pages = {1: "<p>a</p>\r\n\r\nWARC/1.1\r\n", 2: "same", 5: "same", 9: "same", 7: None, 8: ""}
    table = spark.createDataFrame([(i, f"http://a.b/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    write_archives(table, f"{scratch}/archives")
    found = {}
    for r in assemble_captures(read_records(spark, f"{scratch}/archives")).collect():
        page = int(r.metadata.payload.split("\r\n")[0].removeprefix("page-id: "))
        assert r.target_uri == f"http://a.b/{page}" and r.request.head.startswith(f"GET http://a.b/{page} ")
        digest = base64.b32encode(hashlib.sha1((pages[page] or "").encode()).digest()).decode()
        assert r.response.payload_digest == f"sha1:{digest}"
        found[page] = (r.response.type, bytes(r.response.payload).decode())
    assert found == {
        1: ("response", pages[1]),
        2: ("revisit", ""),
        5: ("revisit", ""),
        9: ("response", "same"),
        7: ("revisit", ""),
        8: ("response", ""),
    }


def test_url_rules_and_link_trust(spark):
    rules = [Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/"), Rule("allow", "bad.org", "/ok/")]
    rows = [
        ("http://WWW.good.org/x?y", "<a href='http://friend.net/'>"),
        ("http://bad.org/x", ""),
        ("http://sub.bad.org/ok/1", ""),
        ("http://farm.net/", '<a href="http://bad.org/1"><a href=http://bad.org/2>'),
        ("http://friend.net", '<a href="http://bad.org/">'),
        ("http://notbad.org/", None),
        ("no url", ""),
        (None, ""),
    ]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, rules).collect()}
    assert got == {
        0: ("www.good.org", "/x", "good.org/", "allow"),
        1: ("bad.org", "/x", "bad.org/", "block"),
        2: ("sub.bad.org", "/ok/1", "bad.org/ok/", "allow"),
        3: ("farm.net", "/", None, "block"),
        4: ("friend.net", "", None, "allow"),
        5: ("notbad.org", "/", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_hosts_with_mixed_pages_spread_trust_and_distrust(spark):
    rules = [Rule("block", "mixed.org", "/bad/"), Rule("allow", "fair.org", "/good/")]
    to_mixed = '<a href="http://mixed.org/bad/1">'
    rows = [
        ("http://mixed.org/bad/1", ""),
        ("http://mixed.org/bad/2", ""),
        ("http://mixed.org/other", ""),
        ("http://fair.org/good/1", '<a href="http://friend.net/">'),
        ("http://fair.org/good/2", ""),
        ("http://fair.org/other", ""),
        ("http://farm.net/", to_mixed * 2),
        ("http://friend.net/", to_mixed + '<a href="http://else.net/">'),
    ]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, html string")
    blocked = {rows[r.page_id][0] for r in judge_urls(table, rules).where("verdict = 'block'").collect()}
    assert blocked == {"http://mixed.org/bad/1", "http://mixed.org/bad/2", "http://farm.net/"}


def test_distrust_reaches_all_of_many_linkers(spark):
    link = '<a href="http://bad.org/">'
    rows = [("http://bad.org/", ""), ("http://busy.net/", link + '<a href="http://else.net/">' * 9)]
    rows += [(f"http://farm{i}.net/", link) for i in range(40)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, html string")
    verdicts = {r.host: r.verdict for r in judge_urls(table, [Rule("block", "bad.org", "/")]).collect()}
    assert {host for host, verdict in verdicts.items() if verdict == "allow"} == {"busy.net"}


def test_search_matches_brute_force(spark):
    rng = random.Random(1)
    vectors = {i: [rng.randint(-3, 3) / 256 for _ in range(6)] for i in range(1500)}
    rows = [*vectors.items(), (5000, None), (5050, [float("nan")] * 6), (5100, [None] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", quantize(F.col("embedding")).alias("vector"))
    got = defaultdict(list)
    for r in top_k(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    whole = {i: [round(256 * x) for x in v] for i, v in vectors.items()}
    expected = {
        q: sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5] for q in range(0, 1500, 50)
    }
    assert got == expected
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def _archive(path):
    """Lines of all archive files in a folder."""
    return [x for name in glob.glob(f"{path}/part-*") for x in gzip.open(name, "rt", newline="").read().split("\r\n")]


def test_each_archived_record_can_be_read_alone(spark, scratch):
    long = "".join(chr(97 + i * i % 26) for i in range(1000)) * 17_000
    pages = [(1, "http://a.b/1", "one\0\n"), (2, "http://a.b/2", long), (3, "http://a.b/3", "été 你好")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/warc")
    records = []
    for name in glob.glob(f"{scratch}/warc/part-*"):
        rest = open(name, "rb").read()
        while rest:
            member = zlib.decompressobj(31)
            records.append(member.decompress(rest))
            assert member.eof
            rest = member.unused_data
    # The long page takes two members, every other record one.
    assert len(records) == 10 and sum(r.startswith(b"WARC/1.1\r\n") for r in records) == 9
    assert sum(r.endswith(b"\r\n\r\n") for r in records) == 9
    captures = assemble_captures(read_records(spark, f"{scratch}/warc")).collect()
    assert {r.target_uri: bytes(r.response.payload).decode() for r in captures} == {url: html for _, url, html in pages}


def test_archive_dates_are_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_archives(spark.createDataFrame([(1, "http://a.b/", "x")], "page_id long, url string, html string"), f"{scratch}/warc")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    lines = [x for x in _archive(f"{scratch}/warc") if x.startswith("WARC-Date: ")]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(lines) == 3
    assert all(abs(now - dt.datetime.strptime(x.strip(), "WARC-Date: %Y-%m-%dT%H:%M:%SZ")) < dt.timedelta(minutes=5) for x in lines)
