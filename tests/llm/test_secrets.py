"""The secret scan against plain regular expressions and entropies counted window by window."""

import random
import re
import string
from collections import Counter
from math import log2

from pyspark.sql import functions as F

from quorum.llm import secrets

ASSIGN = re.compile(secrets.PATTERNS[0][1], re.ASCII)


def highest_entropy(value, size=secrets.WINDOW):
    windows = (Counter(value[i:i + size]) for i in range(len(value) - size + 1))
    return max(sum(n / size * log2(size / n) for n in w.values()) for w in windows)


def expected(text):
    text = text or ""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    for m in re.finditer(secrets.CANDIDATE, text):
        limit = next((bits for own, bits in secrets.CLASSES if re.search(own, m[0])), None)
        if limit and not any(re.search(a, m[0]) for a in secrets.ALLOWED) and highest_entropy(m[0]) >= limit:
            spans.append(("random", m.start(), m.end()))
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], secrets.KINDS.index(s[0]))))


def found(docs, **options):
    return {r.doc_id: r.spans for r in secrets.find_secrets(docs, **options).select("doc_id", secrets.written(F.col("spans")).alias("spans")).collect()}


def test_made_up_texts(spark):
    # Credentials here are made up for the test.
    rng, parts = random.Random(2), ["password", "Token", "api_key", "APIKEY", "secret", '"', "'", " ", "=", ":", "AKIA", "é", "\U0001f600",
                                    "\n", "abc", "0123", "DEF", "deadbeef", "/", ".", "-", "x1Y2z3"]
    texts = ["".join(rng.choice(parts) if rng.random() < 0.6 else rng.choice(string.ascii_letters + string.digits) for _ in range(rng.randint(0, 200)))
             for _ in range(300)]
    texts += ["", None, " ", "token=token: abcdefgh", "token = abcdefgh " * 700, "id 123e4567-e89b-42d3-a456-426614174000"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("spans", F.lit("x")).withColumn("hex", F.lit(1))
    assert found(docs) == {i: expected(t) for i, t in enumerate(texts)}
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_allow_list_holds_for_random_strings_alone(spark):
    # The key is made up for the test.
    docs = spark.createDataFrame([(1, "token = q8Zr2LmX7vBn4KpT1sWd")], "doc_id long, text string")
    assert found(docs) == {1: "assign:0:28,random:8:28"}
    assert found(docs, allowed=["^q8Zr"]) == {1: "assign:0:28"}


def test_long_candidate(spark):
    docs = spark.createDataFrame([(1, "ab1" * 70_000 + "0123456789abcdef" * 2)], "doc_id long, text string")
    assert found(docs, allowed=[]) == {1: "hex:0:210032,random:0:210032"}
