"""Find and mask credentials in texts, by known formats and by entropy."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Formats with their kind and the least length of what must be long: the value
# of an assignment, or else the whole match.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"(?<![0-9a-f])[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

# Strings whose entropy is measured, and the least entropy in bits per
# character of a secret, by character class. Random strings reach about 3.5
# and 4.0 in a window of 20 characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Long lists of matches and long strings are walked in blocks of this many matches or windows.
BLOCK, WINDOW_BLOCK = 240, 60
HEX_CLASS, HEX_ENTROPY = r"^([0-9a-f]+|[0-9A-F]+)$", 3.0
BASE64_ENTROPY = 3.7

# What looks like a word: letters of one case, a capitalised word, or camel case
# with a part of four or more letters, one a vowel, at least after every two
# shorter ones. About 2% of random strings of 20 letters do.
_SHORT, _LONG = r"[A-Z][a-z]{0,2}", r"(?=[AEIOUY]|[A-Z][a-z]*[aeiouy])[A-Z][a-z]{3,}"
WORD = rf"(?>(?:[A-Z]?[a-z]+|[A-Z]+|[a-z]*(?:{_SHORT}){{0,2}}(?:{_LONG}(?:{_SHORT}){{0,2}}){{1,40}})(?![A-Za-z]))"

# Long strings that are no secrets: letters of one case, words without digits,
# plain numbers, UUIDs, names made of words and numbers, and lower-case paths.
# Repeats of groups are bounded or never given back (``++``); others take space
# on the matcher's stack for each repeat.
ALLOWED = (
    r"[a-z+/_=-]+",
    r"[A-Z+/_=-]+",
    rf"[+/_=-]*(?:{WORD}[+/_=-]*){{1,200}}",
    r"[0-9+/_=-]+",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    rf"(?:{WORD}|[0-9]{{1,8}})(?:[_-]+(?:{WORD}|[0-9]{{1,8}})){{1,200}}",
    r"/?[a-z0-9_-]{1,15}+(/[a-z0-9_-]{0,15}+)++",
)

MASK = "[SECRET]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a column once and use it several times."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, pattern: str) -> Column:
    """All matches from left to right with their start and end in characters.

    The lengths of the matches and of the text between them add up to the
    positions. They are added up in blocks, as growing one long array match by
    match would take quadratic time.
    """

    def place(matches: Column) -> Column:
        span = "struct<start:long,end:long,match:string>"
        none = F.array().cast(f"array<{span}>")
        walk = lambda at, spans: F.struct(at.alias("at"), spans.alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.char_length(pair["gap"])
            end = begin + F.char_length(pair["match"])
            return walk(end, F.array_append(state["spans"], F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"))))

        def add_block(state: Column, pairs: Column) -> Column:
            return _let(
                F.aggregate(pairs, walk(state["at"], none), step), lambda b: walk(b["at"], F.array_append(state["spans"], b["spans"]))
            )

        pairs = F.zip_with(matches, F.split(text, pattern, -1), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        blocks = _let(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK)), lambda at: F.slice(p, at, _block_size(matches, at))))
        start = walk(F.lit(0).cast("long"), F.array().cast(f"array<array<{span}>>"))
        return F.when(F.size(matches) > 0, F.flatten(F.aggregate(blocks, start, add_block)["spans"])).otherwise(none)

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _block_size(items: Column, at: Column) -> Column:
    """How many items, up to ``BLOCK``, there are from place ``at``."""
    return F.least(F.lit(BLOCK), F.size(items) - at + 1)


def _count(character: Column, string: Column) -> Column:
    return F.char_length(string) - F.char_length(F.replace(string, character, F.lit("")))


def _high_entropy_part(value: Column, least: Column) -> Column:
    """Start and end of the part of ``value`` covered by windows of enough entropy; start is null if none is.

    The value is walked in blocks, each with the characters that its last
    windows need from the next one, so the time grows with its length only.
    """
    blocks = F.regexp_extract_all(value, F.lit(f".{{1,{WINDOW_BLOCK}}}"), F.lit(0))

    def measure(block: Column, i: Column, following: Column) -> Column:
        part = _let(F.concat(block, F.substring(F.coalesce(following, F.lit("")), 1, WINDOW - 1)), lambda b: _high_entropy_block(b, least))
        return _let(part, lambda p: F.struct((p["start"] + i * WINDOW_BLOCK).alias("start"), (p["end"] + i * WINDOW_BLOCK).alias("end")))

    def join(parts: Column) -> Column:
        return F.struct(F.array_min(F.transform(parts, lambda p: p["start"])).alias("start"), F.array_max(F.transform(parts, lambda p: p["end"])).alias("end"))

    return _let(_let(blocks, lambda all: F.transform(all, lambda b, i: measure(b, i, F.get(all, i + 1)))), join)


def _high_entropy_block(value: Column, least: Column) -> Column:
    """The same for a short value.

    The entropy of a window is log2(W) - sum(c * log2(c)) / W over its
    character counts c. One step to the right changes the counts of the
    character that leaves and of the one that enters, so only their two terms
    of the sum are updated.
    """
    terms = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]
    gain = F.array(*[F.lit(b - a) for a, b in zip(terms, terms[1:])])
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("end"))

    def step(state: Column, i: Column) -> Column:
        before = F.substring(value, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
        after = F.substring(value, F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i, F.lit(WINDOW)))
        left = F.when(i > WINDOW, F.element_at(gain, _count(F.substring(before, 1, 1), before))).otherwise(0.0)
        entered = F.element_at(gain, _count(F.substring(value, i, F.lit(1)), after))
        total = state["sum"] - left + entered
        high = (i >= WINDOW) & (math.log2(WINDOW) - total / WINDOW >= least)
        return F.struct(
            total.alias("sum"),
            F.when(high, F.coalesce(state["start"], (i - WINDOW).cast("long"))).otherwise(state["start"]).alias("start"),
            F.when(high, i.cast("long")).otherwise(state["end"]).alias("end"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.char_length(value)), start, step)


def _entropy_spans(text: Column, allowed: tuple[str, ...]) -> Column:
    suppressed = "^(" + "|".join(f"(?:{p})" for p in allowed) + ")$" if allowed else "(?!)"
    candidates = F.filter(_spans(text, CANDIDATE), lambda s: ~s["match"].rlike(suppressed))

    def measure(span: Column) -> Column:
        least = F.when(span["match"].rlike(HEX_CLASS), HEX_ENTROPY).otherwise(BASE64_ENTROPY)
        # Evaluated once here, not at each step along the string.
        part = _let(least, lambda least: _high_entropy_part(span["match"], least))
        return _let(
            part,
            lambda part: F.struct((span["start"] + part["start"]).alias("start"), (span["start"] + part["end"]).alias("end")),
        )

    return F.filter(F.transform(candidates, measure), lambda s: s["start"].isNotNull())


def find_secrets(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Secrets of a whole text, as an array of ``start, rank, end, kind``.

    ``start`` and ``end`` count characters, the end exclusive. ``kind`` is
    ``assign`` (a name such as ``password`` with a value of 8 or more
    characters), ``access`` (AKIA keys), ``hex`` (32 or more digits) or
    ``entropy``: the random-looking part of a string that matches none of the
    patterns in ``allowed``. Entropy adds only spans that the others do not
    cover whole.
    The array is ordered by start, then kind in that order. A null or empty
    text has none.
    """
    text = F.coalesce(text, F.lit(""))
    value = lambda s: F.regexp_extract(s["match"], ASSIGNMENT, 2)
    assigned = F.filter(_spans(text, ASSIGNMENT), lambda s: F.char_length(value(s)) >= ASSIGNED_LENGTH)

    def ranked(spans: Column, rank: int) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(KINDS[rank]).alias("kind")),
        )

    known = F.concat(ranked(assigned, 0), ranked(_spans(text, ACCESS_KEY), 1), ranked(_spans(text, HEX_STRING), 2))

    def with_entropy(base: Column) -> Column:
        more = ranked(_entropy_spans(text, allowed), 3)
        # How far the spans in ``base``, ordered by start, cover ``s`` without a gap.
        reach = lambda s: F.aggregate(
            base, s["start"], lambda at, b: F.when(b["start"] <= at, F.greatest(at, b["end"])).otherwise(at)
        )
        return F.array_sort(F.concat(base, F.filter(more, lambda s: reach(s) < s["end"])))

    return _let(F.array_sort(known), with_entropy)


def mask_secrets(documents: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping ones by a single mask.

    All rows and columns stay. Texts without secrets, null ones included, do
    not change.
    """

    def masked(secrets: Column) -> Column:
        text = F.col("text")
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

        def step(state: Column, secret: Column) -> Column:
            gap = F.substring(text, (state["at"] + 1).cast("int"), (secret["start"] - state["at"]).cast("int"))
            done = F.when(secret["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], gap, F.lit(mask)))
            return F.struct(F.greatest(state["at"], secret["end"]).alias("at"), done.alias("done"))

        def finish(state: Column) -> Column:
            return F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.char_length(text)))

        return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, finish)).otherwise(text)

    return documents.withColumn("text", _let(find_secrets(F.col("text")), masked))
