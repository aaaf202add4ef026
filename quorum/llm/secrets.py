"""Finds secrets in texts: passwords, access keys, long hexadecimal numbers, random strings.

Three kinds follow from patterns. The fourth, ``random``, comes from entropy: a window
slides over every candidate string (a run of Base64 characters), and with each character
that enters and leaves, the counts in the window and their entropy are brought up to date.
A candidate is a secret if a window reaches the limit of its character class, unless it
matches an allow-list of harmless forms. The allow-list holds for that kind alone.

Everything is built from SQL functions and runs where the texts are, without a shuffle.
Offsets are in code points, ends exclusive. Null and empty texts have no spans. Repeated
rows are searched one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.common import text_or_empty

#: Kind, pattern, its group that must be long enough, and how long. In order of equal starts.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
RANDOM = "random"
KINDS = [*(kind for kind, *_ in PATTERNS), RANDOM]

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes and the entropy, in bits a character, from which on a window of theirs is random.
CLASSES = [(r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", 3.0), (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", 3.0), (r"(?=.*[0-9])(?=.*[A-Za-z])", 4.0)]
#: UUIDs, content digests, alphabets, sample keys, paths in lower case.
ALLOWED = [r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"^sha(1|256|384|512)[-_=]", r"(?i)0123456789|abcdefghij",
           r"(?i)example", r"^/?([a-z0-9_-]{1,19}/)+[a-z0-9_-]{0,19}$"]

MATCHES = "array<struct<start:long,end:long,value:string>>"
BLOCK = 256
FIRST, SLOTS = ord("+"), ord("z") - ord("+") + 1  # the code points that candidates are made of
WEIGHTS = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]  # what n equal characters take off a window's entropy, times WINDOW


def running_totals(numbers: Column) -> Column:
    """Each of the numbers, of which there is at least one, plus all before it. Works in blocks, since every addition to an array copies it."""
    def totals(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<long>"), lambda done, x: F.concat(
            done, F.array(x + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))))

    def last(values: Column) -> Column:
        return F.get(values, F.size(values) - 1)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")),
                         lambda i: totals(F.slice(numbers, i * BLOCK + 1, F.lit(BLOCK))))
    raised = F.zip_with(blocks, totals(F.transform(blocks, last)), lambda own, end: F.transform(own, lambda x: x + end - last(own)))
    return F.flatten(raised)


def with_matches(df: DataFrame, pattern: str, name: str) -> DataFrame:
    """Adds the pattern's matches in the column ``text``, from left to right: start, end, value."""
    found, steps = f"{name}_found", f"{name}_steps"
    gaps = F.slice(F.split("text", pattern), F.lit(1), F.size(found))
    return (df.withColumn(found, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
            .withColumn(steps, F.when(F.size(found) > 0, F.zip_with(gaps, found, lambda gap, own: (F.length(gap) + F.length(own)).cast("long"))))
            .withColumn(name, F.when(F.size(found) > 0, F.zip_with(running_totals(F.col(steps)), found, lambda end, value: F.struct(
                (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))).otherwise(F.array().cast(MATCHES)))
            .drop(found, steps))


def count(counts: Column, slot: Column) -> Column:
    return F.ascii(F.substring(counts, slot + 1, F.lit(1))) - ord("0")


def with_count(counts: Column, slot: Column, n: Column) -> Column:
    return F.overlay(counts, F.chr(n + ord("0")), slot + 1)


def highest_entropy(value: Column) -> Column:
    """The highest entropy of the windows in a candidate, in bits a character.

    The counts of the characters in the window are the characters of a string, from "0" on:
    two of them change with each step, and functions of strings leave the others alone.
    """
    weight = lambda n: F.get(F.array(*map(F.lit, WEIGHTS)), n)
    slots = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c) - FIRST)
    left = F.slice(F.concat(F.array_repeat(F.lit(-1), WINDOW), slots), F.lit(1), F.length(value))
    moves = F.zip_with(slots, left, lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    start = F.struct(F.lit("0" * SLOTS).alias("counts"), F.lit(0).alias("seen"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("highest"))

    def move(state: Column, x: Column) -> Column:
        counts = state["counts"]
        leaving = F.when(x["old"] >= 0, count(counts, x["old"])).otherwise(0)
        entering = count(counts, x["new"]) - (x["new"] == x["old"]).cast("int")
        total = state["weight"] + weight(entering + 1) - weight(entering) - F.when(
            leaving > 0, weight(leaving) - weight(leaving - 1)).otherwise(0.0)
        counts = F.when(x["old"] >= 0, with_count(counts, x["old"], leaving - 1)).otherwise(counts)
        counts = with_count(counts, x["new"], entering + 1)
        entropy = F.when(state["seen"] >= WINDOW - 1, log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(counts.alias("counts"), (state["seen"] + 1).alias("seen"), total.alias("weight"),
                        F.greatest(state["highest"], entropy).alias("highest"))

    return F.aggregate(moves, start, move, lambda state: state["highest"])


def is_random(value: Column, allowed: Sequence[str]) -> Column:
    limit = F.coalesce(*(F.when(value.rlike(own), F.lit(bits)) for own, bits in CLASSES))
    harmless = F.lit(False)
    for form in allowed:
        harmless |= value.rlike(form)
    return F.when(limit.isNull() | harmless, False).otherwise(highest_entropy(value) >= limit)


def long_enough(matches: str, pattern: str, group: int, least: int) -> Column:
    """The matches whose group has at least so many characters."""
    return F.filter(matches, lambda x: F.length(F.regexp_extract(x["value"], pattern, group)) >= least)


def as_spans(matches: Column, kind: int) -> Column:
    return F.transform(matches, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, spans (array of start, kind as its place in ``KINDS``, end), in order."""
    found = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    for kind, pattern, *_ in PATTERNS:
        found = with_matches(found, pattern, kind)
    found = with_matches(found, CANDIDATE, RANDOM)
    kept = [long_enough(*own) for own in PATTERNS] + [F.filter(RANDOM, lambda x: is_random(x["value"], allowed))]
    return found.select("doc_id", F.array_sort(F.concat(*(as_spans(own, kind) for kind, own in enumerate(kept)))).alias("spans"))


def of_kind(spans: str, *kinds: str) -> Column:
    """The spans of these kinds."""
    return F.filter(spans, lambda x: x["kind"].isin(*map(KINDS.index, kinds)))


def written(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
