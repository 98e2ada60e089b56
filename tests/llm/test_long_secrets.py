"""Secrets in very long strings, found in time that grows with their length only."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.secret_scan import find_secrets, mask_secrets

# All keys are made up for the test.
_BASE64 = string.ascii_letters + string.digits + "+/"
_LENGTH = 300_000


def _random(seed, n, letters=_BASE64):
    return "".join(random.Random(seed).choices(letters, k=n))


def _spans(spark, text):
    row = spark.createDataFrame([(text,)], "text string").select(find_secrets(F.col("text")).alias("s")).first()
    return [(s.kind, s.start, s.end) for s in row.s]


def _random_part(text, least=3.7):
    """Start and end of the windows of 20 characters with enough entropy."""
    entropy = lambda w: -sum(c / 20 * math.log2(c / 20) for c in Counter(w).values())
    high = [i for i in range(len(text) - 19) if entropy(text[i : i + 20]) >= least]
    return (min(high), max(high) + 20) if high else None


@pytest.mark.parametrize("lead", [0, 1, 59, 60, 61, 500])
def test_random_part_of_a_long_string(spark, lead):
    text = "aB1" * (lead // 3) + "=" * (lead % 3) + _random(lead, 137) + "xY2" * 90
    assert _spans(spark, text) == [("entropy", *_random_part(text))]


def test_image_embedded_as_text(spark):
    text = "src=data," + _random(1, _LENGTH)
    ((kind, start, end),) = _spans(spark, text)
    assert kind == "entropy" and start <= 12 and end >= len(text) - 5


def test_long_paths_and_names_are_no_secrets(spark):
    for part in ("/a1", "/", "a-", "Word", "Ab/", "x_1-"):
        assert _spans(spark, part * (_LENGTH // len(part))) == []


def test_very_many_keys(spark):
    parts = [f"token={_random(i, 10)} AKIA{_random(i, 16, string.ascii_uppercase)}" for i in range(5000)]
    text, expected, at = "é ".join(parts), [], 0
    for part in parts:
        expected += [("assign", at, at + 16), ("access", at + 17, at + 37)]
        at += len(part) + 2
    assert [s for s in _spans(spark, text) if s[0] != "entropy"] == expected
    masked = mask_secrets(spark.createDataFrame([(text,)], "text string")).first().text
    assert masked == "é ".join(["[SECRET] [SECRET]"] * 5000)
