"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the passages of toxic
texts whose words ordinary texts lack. Every word of a text is a window. It is compressed
with the ordinary dictionary alone, and with the toxic one behind it; the bytes saved are
its distance. Ordinary words save none. What share of the windows reaches each distance
gives the score, through weights calibrated on the labelled sample. A share doesn't grow
with the text, so a rare false alarm in a long text counts for little.

Null and empty texts have no windows; their score is what the labels make likely without
any. Without a toxic example nothing can be learnt, and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quorum.llm.common import chunks, text_or_empty

TOXIC_SAMPLE, ORDINARY_SAMPLE = 1_500, 4_500  # labelled documents to learn from, at most
ORDINARY_TEXTS, ORDINARY_CHARS = 1_000, 20_000  # of them, those that train the ordinary dictionary; their longest
DICTIONARY_BYTES, TOXIC_BYTES, TOXIC_WORDS = 65_536, 8_192, 1_000
MIN_CONTEXTS, MIN_SHARE, MIN_RATIO = 3, 0.01, 30  # of a toxic word: words it follows, a toxic text, against ordinary texts
DISTANCES = 10  # the distances told apart
USUAL_WINDOWS, FEWEST_WINDOWS = 300, 30  # shares are windows in so many; texts count as that much longer, as a few windows tell little
CACHE_ENTRIES = 200_000
# zstandard looks for no match in a window's last bytes and stores short windows as they are, so each window
# stands between fixed bytes that both dictionaries hold.
HEAD, TAIL = b"<<<<the window starts behind this fixed header>>>> ", b" \n\n\n\n\n\n\n\n"
NO_LETTERS = bytes(range(1, 65)) + b"[\\]^_`{|}~\x7f"
SEPARATE = bytes.maketrans(NO_LETTERS, b" " * len(NO_LETTERS))


def windows(text: str) -> list[bytes]:
    """The text's words, in lower case; ASCII signs and digits separate them."""
    return text.lower().encode().translate(SEPARATE).split()


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        12, source_size=64, dict_size=len(content), min_match=5, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class Distances(dict):
    """Bytes that the toxic dictionary saves on each window seen so far."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.plain, self.toxic = compressor(ordinary + HEAD).compress, compressor(ordinary + toxic + HEAD).compress

    def __missing__(self, window: bytes) -> int:
        framed = HEAD + window + TAIL
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        saved = self[window] = min(DISTANCES, max(0, len(self.plain(framed)) - len(self.toxic(framed))))
        return saved

    def shares(self, text: str) -> np.ndarray:
        """What share of the windows saves at least 1, 2, ... bytes, on a logarithmic scale."""
        saved = np.fromiter(map(self.__getitem__, windows(text)), dtype=np.int64)
        found = np.bincount(saved, minlength=DISTANCES + 1)[:0:-1].cumsum()[::-1]
        return np.log1p(found * USUAL_WINDOWS / (len(saved) + FEWEST_WINDOWS))


_DISTANCES: dict[str, Distances] = {}  # of the last model that this worker used


@dataclass
class ToxicityModel:
    ordinary: bytes = b""
    toxic: bytes = b""
    weights: np.ndarray | None = None
    name: str = field(default_factory=lambda: uuid4().hex)

    def distances(self) -> Distances:
        if self.name not in _DISTANCES:
            _DISTANCES.clear()
            _DISTANCES[self.name] = Distances(self.ordinary, self.toxic)
        return _DISTANCES[self.name]

    def features(self, text: str | Column) -> Column:
        """``Distances.shares`` of the column's texts."""
        @arrow_udf("array<double>")
        def shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array([self.distances().shares(x) for some in chunks(texts) for x in some], pa.list_(pa.float64()))

        return shares(text_or_empty(text))

    def score(self, text: str | Column) -> Column:
        """How likely the column's texts are toxic, from 0 to 1."""
        if self.weights is None:
            return F.lit(0.0)

        @arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = [self.distances().shares(x) for some in chunks(texts) for x in some]
                yield pa.array(logistic(np.array(found).reshape(-1, DISTANCES), self.weights), pa.float64())

        return scores.asNondeterministic()(text_or_empty(text))  # so that it runs once, however often it is used


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))


def calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty, by Newton's method."""
    x = np.column_stack((np.ones(len(features)), features))
    ridge = np.eye(x.shape[1])
    ridge[0, 0] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(features, weights)
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ weights)
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of labelled documents: text, toxic. ``labels``: doc_id and toxic (0 or 1) of those to learn from."""
    order = F.xxhash64("doc_id")
    ids = [labels.filter(F.col("toxic") == kind).select(F.col("doc_id").alias("__id"), F.col("toxic").alias("__toxic"))
           .orderBy(F.xxhash64("__id"), "__id").limit(most) for kind, most in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE))]
    chosen = F.broadcast(ids[0].union(ids[1]))  # at most the two bounds
    return docs.join(chosen, docs["doc_id"] == F.col("__id")).select(
        order.alias("place"), text_or_empty(docs["text"]).alias("text"), F.col("__toxic").alias("toxic"))


def trained(texts: list[bytes], size: int, **settings: int) -> bytes:
    """A zstandard dictionary trained on the texts; too few to train on are the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, texts, **settings).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-size:]


def toxic_passages(sample: DataFrame, words: list[str]) -> list[bytes]:
    """The words of each toxic text that are among ``words``, in their order, each once."""
    known = frozenset(w.encode() for w in words)

    @arrow_udf("binary")
    def passages(texts: pa.Array) -> pa.Array:
        return pa.array([b"  ".join([b"", *dict.fromkeys(w for w in windows(x.as_py()) if w in known), b""]) for x in texts], pa.binary())

    kept = sample.filter("toxic = 1").select("place", passages("text").alias("passage")).filter(F.octet_length("passage") > 2)
    return [bytes(r.passage) for r in kept.orderBy("place").collect()]  # at most TOXIC_SAMPLE


def toxic_words(sample: DataFrame, toxic_texts: int, ordinary_texts: int) -> list[str]:
    """Words far likelier in toxic texts, the likeliest last.

    A word counts once for each word it follows, so copies of one text add nothing.
    """
    @arrow_udf("array<struct<word:string,previous:string>>")
    def pairs(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            own = [w.decode() for w in windows(text.as_py())]
            found.append([{"word": w, "previous": p} for w, p in set(zip(own, ["", *own]))])
        return pa.array(found, pa.list_(pa.struct([("word", pa.string()), ("previous", pa.string())])))

    contexts = sample.select("toxic", F.explode(pairs("text")).alias("pair")).select("toxic", "pair.*")
    counts = (contexts.groupBy("word", "previous").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("ordinary"))
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("ordinary")).alias("ordinary")))
    chosen = counts.filter((F.col("toxic") >= max(MIN_CONTEXTS, MIN_SHARE * toxic_texts)) & (
        F.col("toxic") / toxic_texts >= MIN_RATIO * (F.col("ordinary") + 0.5) / max(1, ordinary_texts)))
    return [r.word for r in chosen.orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect()][::-1]


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` names. Rows with a null label are left out."""
    sample = labelled_sample(docs, labels).persist()
    try:
        sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
        if not sizes.get(1):
            return ToxicityModel()
        plain = [r.text.lower().encode() for r in sample.filter((F.col("toxic") == 0) & (F.length("text") <= ORDINARY_CHARS))
                 .orderBy("place").limit(ORDINARY_TEXTS).select("text").collect()]
        passages = toxic_passages(sample, toxic_words(sample, sizes[1], sizes.get(0, 0)))
        model = ToxicityModel(trained(plain, DICTIONARY_BYTES), trained(passages, TOXIC_BYTES, k=32, d=6))
        found = sample.select("toxic", model.features("text").alias("features")).collect()
        model.weights = calibrate(np.array([r.features for r in found], dtype=float), np.array([r.toxic for r in found], dtype=float))
        return model
    finally:
        sample.unpersist()
