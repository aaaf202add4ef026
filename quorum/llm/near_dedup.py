"""Near-duplicates with HyperMinHash.

The shingles of a text fall into buckets by their hash. A bucket's register keeps the
smallest hash as its number of leading zeros and the bits that follow (the mantissa).
Bands of registers propose candidates, and the registers estimate their Jaccard
similarity, corrected for chance collisions. Only full shingle sets confirm a link.

Texts with the same shingle set are one class and take part once. The members of a band
are cut into tiles, and each pair of tiles is a group of its own, so no group grows with
the data. Pairs never become rows: a group first names the partners that look similar for
each member, then gets the full sets of those alone, and gives links that join what isn't
joined yet. Every likely pair is either joined already or compared on full sets.

Bands too large for one tile are first compared with a few of their members, the heads.
Members that this joins get tiles of their own, which aren't compared with each other. So
the work for a large group of near copies grows with its size, not with the square of it.

With 32 bands of 4 registers, a pair at the threshold shares no band once in 190,000
times, and once in 48,000 if it has 3 and 4 shingles. The estimate loses a pair once in 8
million times at most. Null and empty texts have no shingles and are linked with nothing. Rows that share
an id count as copies of it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128_digest

from quorum.llm.common import text_or_empty
from quorum.llm.shingles import SIMILAR_PERCENT, components, mixed, shingle_hashes, shingle_sets
from quorum.operators.common import stored

BUCKET_BITS, BANDS = 7, 32
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 26
LIKELY = 0.49  # estimates from here on are verified: just under the half that sets of 3 and 4 shingles can get
TILE, TILE_SHINGLES = 2_000, 2_000_000  # members of a band, and shingles in them, that a tile holds, about
HEADS = 3  # members of a large band that all others are compared with first
GROUPED = "band long, one long, other long, id long, partners array<long>"
SKETCH = "struct<n_shingles:long,shingle_set:binary,registers:binary>"


def registers(hashes: np.ndarray) -> np.ndarray:
    """The registers of sorted distinct hashes; 0 marks an empty bucket."""
    out = np.zeros(BUCKETS, dtype="<u4")
    buckets, first = np.unique(hashes >> np.uint64(64 - BUCKET_BITS), return_index=True)
    rest = hashes[first] << np.uint64(BUCKET_BITS)
    size = 64 - np.frexp(rest.astype(np.float64))[1]  # rounding up may hide one zero, alike for equal hashes
    zeros = np.where(rest > 0, np.clip(size, 0, 64 - BUCKET_BITS), 64 - BUCKET_BITS).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    out[buckets.astype(np.int64)] = ((zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS)) | mantissa
    return out


def sketch(text: str | Column, registers: Callable[[np.ndarray], np.ndarray] = registers) -> Column:
    """Size of the shingle set, a 128-bit digest of it, and its registers; the last two are null without shingles.

    ``registers`` makes ``BUCKETS`` numbers of 32 bits from the sorted hashes of the set.
    """
    @arrow_udf(SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        sizes, digests, kept = [], [], []
        for x in texts:
            own = np.unique(shingle_hashes(x.as_py()))
            sizes.append(len(own))
            digests.append(xxh3_128_digest(own.tobytes()) if len(own) else None)
            kept.append(registers(own).tobytes() if len(own) else None)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(kept, pa.binary())],
                                          ["n_shingles", "shingle_set", "registers"])

    return sketches.asNondeterministic()(text_or_empty(text))  # so that it runs once, however often it is used


def as_matrix(kept: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(kept.to_pylist()), dtype="<u4").reshape(-1, BUCKETS)


def band_hashes(matrix: np.ndarray) -> np.ndarray:
    """A hash for each text and band; 0 where all registers of the band are empty."""
    width = BUCKETS // BANDS
    parts = matrix.reshape(-1, BANDS, width).astype(np.uint64)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(width):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return np.where(parts.any(axis=2), total, 0).view(np.int64)


def bands(kept: str | Column) -> Column:
    """The hashes of the bands that aren't empty, from the column's registers."""
    @arrow_udf("array<long>")
    def hashes(batch: pa.Array) -> pa.Array:
        return pa.array([row[row != 0] for row in band_hashes(as_matrix(batch))], pa.list_(pa.int64()))

    return hashes(kept)


def estimated_jaccard(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Similarity of one text to many: the share of equal registers, without those expected to be equal by chance."""
    equal = ((one == many) & (one > 0)).sum(axis=1)
    used = ((one > 0) | (many > 0)).sum(axis=1)
    ratio = np.maximum(size, sizes) / np.minimum(size, sizes)
    chance = 0.1699 * 2.0 ** (BUCKET_BITS - MANTISSA_BITS + 1) * 4 * ratio / (1 + ratio) ** 2
    return np.maximum(0, equal - chance) / np.maximum(1, used)


def likely_partners(members: DataFrame) -> DataFrame:
    """For each member that looks similar to others of its group, who they are: band, one, other, id, partners.

    ``members``: band, one, other (the pair of tiles), tile, id, n_shingles, registers. A
    pair is named once, by its first common band.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids, sizes, tile = (table[c].to_numpy() for c in ("id", "n_shingles", "tile"))
        matrix = as_matrix(table["registers"])
        keys = band_hashes(matrix)
        place = int(np.flatnonzero(keys[0] == table["band"][0].as_py())[0])
        across = table["one"][0].as_py() != table["other"][0].as_py()
        named, partners = np.zeros(len(ids), dtype=bool), [np.zeros(0, dtype=np.int64)] * len(ids)
        for i in range(len(ids) - 1):
            fit = 100 * np.minimum(sizes[i], sizes[i + 1:]) >= SIMILAR_PERCENT * np.maximum(sizes[i], sizes[i + 1:])
            if across:
                fit &= tile[i + 1:] != tile[i]
            j = i + 1 + np.flatnonzero(fit)
            if place and len(j):
                j = j[~((keys[j, :place] == keys[i, :place]) & (keys[i, :place] != 0)).any(axis=1)]
            if len(j):
                j = j[estimated_jaccard(matrix[i], matrix[j], sizes[i], sizes[j]) >= LIKELY]
            if len(j):
                partners[i] = ids[j]
                named[i] = named[j] = True
        group = [pa.array([table[c][0].as_py()] * int(named.sum()), pa.int64()) for c in ("band", "one", "other")]
        return pa.table([*group, pa.array(ids[named]), pa.array([p for p, n in zip(partners, named, strict=True) if n], pa.list_(pa.int64()))],
                        names=["band", "one", "other", "id", "partners"])

    return members.groupBy("band", "one", "other").applyInArrow(compare, GROUPED)


def confirmed_links(named: DataFrame) -> DataFrame:
    """Links a, b of each group that connect all its similar texts. ``named``: band, one, other, id, partners, shingles."""
    def confirm(table: pa.Table) -> pa.Table:
        sets = {i: x.values.to_numpy() for i, x in zip(table["id"].to_pylist(), table["shingles"], strict=True)}
        root, links = {i: i for i in sets}, []

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for a, partners in zip(table["id"].to_pylist(), table["partners"].to_pylist(), strict=True):
            for b in partners:
                if find(a) != find(b):
                    shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * shared >= SIMILAR_PERCENT * (len(sets[a]) + len(sets[b]) - shared):
                        root[find(b)] = find(a)
                        links.append((a, b))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return named.groupBy("band", "one", "other").applyInArrow(confirm, "a long, b long")


def tiles() -> Column:
    """How many tiles the members of a group need."""
    return F.ceil(F.greatest(F.count("*") / TILE, F.sum("n_shingles") / TILE_SHINGLES))


def likely_copies(crowded: DataFrame, sketches: DataFrame) -> DataFrame:
    """The members of large bands that look similar to a head of their band, in the form of ``likely_partners``.

    A group has the members of one tile, and the head that they are compared with.
    """
    heads = crowded.groupBy("band").agg(F.array(*(F.min_by("id", F.xxhash64("id", F.lit(i))) for i in range(HEADS))).alias("heads"))
    asked = (crowded.join(heads, "band").select("id", "n_shingles", F.explode("heads").alias("band"))
             .filter("id <> band").distinct())
    sizes = asked.groupBy("band").agg(tiles().alias("tiles"))
    members = asked.join(sizes, "band").select("band", F.pmod(F.xxhash64("id"), F.col("tiles")).alias("one"), "id")
    own = sizes.select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("one"), F.col("band").alias("id"))

    def compare(table: pa.Table) -> pa.Table:
        ids, sizes, matrix = table["id"].to_numpy(), table["n_shingles"].to_numpy(), as_matrix(table["registers"])
        head, tile = table["band"][0].as_py(), table["one"][0].as_py()
        at = int(np.flatnonzero(ids == head)[0])
        likely = ids[(estimated_jaccard(matrix[at], matrix, sizes[at], sizes) >= LIKELY) & (ids != head)].tolist()
        named = [head, *likely] if likely else []
        group = [pa.array([x] * len(named), pa.int64()) for x in (head, tile, tile)]
        return pa.table([*group, pa.array(named, pa.int64()), pa.array([[head] if x != head else [] for x in named], pa.list_(pa.int64()))],
                        names=["band", "one", "other", "id", "partners"])

    return members.union(own).join(sketches, "id").groupBy("band", "one").applyInArrow(compare, GROUPED)


def tiles_apart(crowded: DataFrame, joined: DataFrame) -> DataFrame:
    """The members of large bands for each pair of tiles they are in, without pairs that ``joined`` (id, component) settles.

    A component that fills several tiles of a band is a part of its own; the band's other
    members are the part null. Tiles are compared across parts, and within the part null.
    """
    known = crowded.join(joined, "id", "left")
    large = known.filter("component IS NOT NULL").groupBy("band", "component").agg(tiles().alias("own")).filter("own > 1")
    placed = known.join(large, ["band", "component"], "left").select(
        "band", "id", "n_shingles", F.when(F.col("own").isNotNull(), F.col("component")).alias("part"))
    parts = placed.groupBy("band", "part").agg(tiles().alias("tiles"))
    others = parts.select(F.col("band").alias("b"), F.col("part").alias("with"), F.col("tiles").alias("with_tiles"))
    both = parts.join(others, (F.col("band") == F.col("b")) & (F.col("part").isNull() | ~F.col("part").eqNullSafe(F.col("with"))))
    both = both.select("b", F.col("part").alias("p"), "tiles", "with", "with_tiles")
    tile, other = F.xxhash64("part", F.pmod(F.xxhash64("id"), F.col("tiles"))), F.xxhash64("with", "with_tile")
    return (placed.join(both, (F.col("band") == F.col("b")) & F.col("part").eqNullSafe(F.col("p")))
            .withColumn("with_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("with_tiles") - 1)))
            .select("band", F.least(tile, other).alias("one"), F.greatest(tile, other).alias("other"), tile.alias("tile"), "id", "n_shingles"))


def similar_links(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links a, b that connect all similar texts among ``sketches`` (id, n_shingles, registers)."""
    def confirmed(named: DataFrame) -> DataFrame:
        named = stored(named, "partners")
        return confirmed_links(named.join(shingle_sets(docs, named.select("id").distinct()), "id"))

    banded = stored(sketches.select("id", "n_shingles", F.explode(bands("registers")).alias("band")), "bands")
    sizes = stored(banded.groupBy("band").agg(F.count("*").alias("size"), tiles().alias("tiles")).filter("size > 1"), "band-sizes")
    zero, registers = F.lit(0).cast("long"), sketches.select("id", "registers")
    members = banded.join(sizes.filter("tiles = 1"), "band").select(
        "band", zero.alias("one"), zero.alias("other"), zero.alias("tile"), "id", "n_shingles")
    large = sizes.filter("tiles > 1").select("band")
    if large.isEmpty():
        return confirmed(likely_partners(members.join(registers, "id")))
    crowded = stored(banded.join(large, "band"), "large-bands")
    copies = stored(confirmed(likely_copies(crowded, sketches)), "copies")
    apart = tiles_apart(crowded, components(copies))
    return confirmed(likely_partners(members.unionByName(apart).join(registers, "id"))).union(copies)


def near_duplicates(docs: DataFrame, registers: Callable[[np.ndarray], np.ndarray] = registers) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id it is linked to over any path), kept."""
    prints = stored(docs.select("doc_id", sketch("text", registers).alias("s")).select("doc_id", "s.*"), "sketches")
    classes = prints.filter("shingle_set IS NOT NULL").groupBy("shingle_set").agg(F.min("doc_id").alias("id"))
    sketches = prints.join(classes.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi").select(
        F.col("doc_id").alias("id"), "n_shingles", "registers")
    found = components(similar_links(docs, sketches))
    labels = classes.join(found, "id", "left").select(
        F.col("shingle_set").alias("own_set"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return prints.join(labels, F.col("shingle_set") == F.col("own_set"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
