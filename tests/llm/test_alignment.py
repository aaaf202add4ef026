"""Aligned tokens against a plain walk over both token lists."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from quorum.llm import alignment
from quorum.llm.common import parts_at_spaces, prepare_workers

SIGNS = [*"  ,.'\n\t0aéß漢\U0001f600\x00", "▁", " the ", "tokenizer", "<|endoftext|>", "<s>", "  \n", "Straße ", "1999"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["", None, " ", "a", "x▁y"] + ["".join(rng.choice(SIGNS) for _ in range(rng.randint(1, 60))) for _ in range(400)]


def walk(pair, text):
    """The groups and links of one text, or none."""
    if not text:
        return 0, 0, [], []
    ids = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    tokens = [[known[i].as_py() for i in own] for own, known in zip(ids, pair.bytes)]
    if any(b"".join(own) != (" " + text).encode() for own in tokens):
        return 0, 0, [], []
    ends = [[*accumulate(map(len, own))] for own in tokens]
    groups, links, start = [], [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = tuple(own.index(end) + 1 for own in ends)
        groups.append("|".join(",".join(map(str, own[a:b])) for own, a, b in zip(ids, start, stop)))
        links.append((ids[0][stop[0] - 1], ids[1][stop[1] - 1]))
        start = stop
    return len(ids[0]), len(ids[1]), groups, links


def test_alignment_of_all_texts(spark, paths, texts):
    prepare_workers(spark)
    pair = alignment.tokenizer_pair(*paths)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3)
    walked = [walk(pair, t) for t in texts]
    counts = Counter(link for *_, links in walked for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {(i, a, b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for i, (a, b, groups, links) in enumerate(walked)}
    assert sum(not w[0] for w in walked) > 4
    assert {tuple(r) for r in alignment.align_tokenizers(docs, *paths).collect()} == want
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0


def test_cutting_long_texts_changes_nothing(paths, texts, monkeypatch):
    pair = alignment.tokenizer_pair(*paths)
    known = [x or "" for x in texts] + [" " * 3000, "word " * 2000]
    whole = alignment.align_texts(pair, known).to_pylist()
    monkeypatch.setattr(alignment, "PART_CHARS", 20)
    assert any(len([*parts_at_spaces(x, 20)]) > 1 for x in known)
    assert alignment.align_texts(pair, known).to_pylist() == whole
