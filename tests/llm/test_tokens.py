"""Tokenisation against the libraries, packing and batching against their rules."""

import os
import random

import numpy as np
import pytest
import tiktoken
import tokenizers

from quorum.llm import byte_bpe, length_buckets, packed_ids, token_counts, tokens
from quorum.llm.pretokens import split_pieces
from quorum.llm.tokens import PATTERN, token_ids

SIGNS = list("  '  '\n\t\r 　stmdrevelalllxyzAB019²½,.!-_é漢字Ä\U0001f600́​\x00\x1c\x85")


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = ["", "'", "''s", "it's 're 'll 'l l'", "a" * 3000, "= " * 300, " \n ", "x<|endoftext|> y", "<|endoftext|>"]
    return odd + ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 40))) for _ in range(3000)]


def test_encoding_equals_the_library_and_decodes(texts, folder):
    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    known = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    ids = [*byte_bpe.encoder(path).encode(texts)]
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [known.encode_ordinary(x) for x in texts]
    assert [byte_bpe.decoder(path).decode(x).decode() for x in ids] == texts


def test_pieces_join_to_the_text(texts):
    assert [b"".join(p).decode() for p in split_pieces(texts)] == texts


def test_counts_equal_the_library(texts, folder):
    path = f"{folder}/byte_bpe_50k.json"
    known = tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert token_counts.counter(path).count(texts) == [len(x.ids) for x in known]


def test_columns_take_nulls_and_empty_tables(spark, folder):
    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "two words")], "doc_id long, text string")
    ids = docs.select("doc_id", byte_bpe.encode("text", path).alias("ids"))
    got = ids.select("doc_id", byte_bpe.token_count("ids"), byte_bpe.decode("ids", path).cast("string"),
                     byte_bpe.token_offsets("ids", path)).orderBy("doc_id").collect()
    assert [r[1] > 0 for r in got] == [False, False, True] and [r[2] for r in got] == ["", "", "two words"]
    assert got[2][3][-1] == 9
    assert docs.filter("doc_id < 0").select(token_counts.count_tokens("text", f"{folder}/byte_bpe_50k.json")).count() == 0


def test_best_fit_takes_the_row_with_least_room():
    rng = random.Random(2)
    lengths = [rng.randint(1, 64) for _ in range(500)]
    places, rows = packed_ids.best_fit(lengths, 64)
    room = []
    for i in sorted(range(500), key=lengths.__getitem__, reverse=True):  # brute force over all open rows
        fits = [r for r in room if r >= lengths[i]]
        at = room.index(min(fits)) if fits else len(room)
        if not fits:
            room.append(64)
        assert 64 - places[i][1] == room[at]
        room[at] -= lengths[i]
    assert len(room) == rows


def test_packed_rows_hold_every_token(spark, folder, work_dir):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    rows = [(1, "a few words"), (2, None), (3, "many words " * 40), (3, "many words " * 40), (4, "")]
    got = packed_ids.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, work_dir, context=32).toPandas()
    known = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = []
    for name, shard in got[got.shard.notna()].groupby("shard"):
        ids, bounds, resets = (np.load(f"{name}.{x}.npy") for x in ("ids", "cu_seqlens", "resets"))
        resets = np.unpackbits(resets, axis=1)
        for r in shard.itertuples():
            start = int(r.row) * 32 + int(r.start)
            assert resets[int(r.row), int(r.start)] == 1 and {start, start + r.n_tokens} <= set(bounds.tolist())
            found.append((r.doc_id, r.part, ids.reshape(-1)[start:start + r.n_tokens].tolist()))
    want = [(i, p // 32, ids[p:p + 32]) for i, t in rows for ids in [known.encode_ordinary(t or "")] for p in range(0, len(ids), 32)]
    assert sorted(found) == sorted(want)
    assert sorted(got[got.shard.isna()].doc_id) == [2, 4]


def test_bucket_bounds_pad_least():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(rng.integers(1, 200, 9)), rng.integers(1, 50, 9)
    counts = counts[:len(lengths)]

    def padding(bounds):
        return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))

    from itertools import combinations
    best = min(padding([*own, lengths[-1]]) for own in combinations(lengths[:-1], 2))
    assert padding(length_buckets.best_buckets(lengths, counts, 3)) == best
    assert length_buckets.best_buckets(np.zeros(0, int), np.zeros(0, int), 3) == []


def test_batches_keep_the_budget_and_all_rows(spark, folder):
    rows = [(i, "word " * (i % 50)) for i in range(400)] + [(7, None), (8, "long " * 500)]
    got = length_buckets.bucket_batches(spark.createDataFrame(rows, "doc_id long, text string"), f"{folder}/byte_bpe_50k.tiktoken", 4, 256).toPandas()
    full = got[got.n_tokens > 0]
    assert len(got) == len(rows) and got[got.n_tokens == 0].batch.isna().all() and (full.n_tokens <= full.bucket_tokens).all()
    size = full.groupby(["bucket_tokens", "batch"]).place.agg(["count", "max"]).reset_index()
    assert (size["count"] == size["max"] + 1).all()
    assert ((size["count"] * size.bucket_tokens <= 256) | (size["count"] == 1)).all()


def test_as_many_buckets_as_lengths_pad_nothing(spark, folder):
    rows = [(i, "word " * n) for i, n in enumerate((65, 67, 131, 131, 301))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = length_buckets.bucket_batches(docs, f"{folder}/byte_bpe_50k.tiktoken", 4).collect()
    assert len({r.n_tokens for r in got}) == 4 and all(r.bucket_tokens == r.n_tokens for r in got)
    assert length_buckets.bucket_batches(docs.filter("doc_id < 0"), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_letters_of_every_unicode_version(folder):
    """All code points, each behind a letter and a space, are cut as the library cuts them."""
    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    known = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    points = [x for x in range(0x110000) if not 0xD800 <= x < 0xE000]
    texts = ["".join(f"a{chr(x)}1 {chr(x)}" for x in points[i:i + 20_000]) for i in range(0, len(points), 20_000)]
    for text in texts:
        assert np.frombuffer(next(byte_bpe.encoder(path).encode([text])), "<u4").tolist() == known.encode_ordinary(text)


def test_long_texts(folder, monkeypatch, texts):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    spaces = token_ids(" " * 2_000_000 + "word", path)
    assert byte_bpe.decoder(path).decode(spaces.astype("<u4").tobytes()) == b" " * 2_000_000 + b"word"
    known = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert len(spaces) == len(known.encode(" " * 2_000_000 + "word").ids)
    joined = " and ".join(texts)
    whole = token_ids(joined, path).tolist()
    monkeypatch.setattr(tokens, "PART_CHARS", 50)
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 50)
    assert token_ids(joined, path).tolist() == np.frombuffer(next(byte_bpe.encoder(path).encode([joined])), "<u4").tolist() == whole
