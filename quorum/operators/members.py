"""Member-level analytics over all processed votes of a chamber.

Everything starts from one ``positions`` table, one row per chamber, vote and
member id, with the member's position ('Yes', 'No', 'Present', 'Not Voting', or
another label) and party on that vote.

Pairwise work (agreement, ideal points) is done as blocked matrix products:
members are hashed into tiles, votes into blocks, and each (tile pair, vote
block) group builds two small dense matrices in pandas/numpy and multiplies them.
No group ever holds more than a tile pair's ballots in one vote block, and no
step enumerates ballot pairs vote by vote.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quorum.functions import text as tx
from quorum.operators.common import stored
from quorum.operators.outcome import vote_congress

# The grouped pandas functions below travel to the executors by value, so Python
# workers need numpy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_ROWS = 500_000  # ballots that one pandas group holds at most, roughly; a Python worker keeps several copies of them


def house_positions(house_ballots: DataFrame, named: bool = False) -> DataFrame:
    """First ballot per vote and member id, position recoded by ``normalize_vote``."""
    name = ["name"] if named else []
    first = house_ballots.filter(F.col("id").isNotNull()).groupBy("vote_key", "id").agg(
        F.min_by(F.struct("vote", "party", *name), F.col("ballot_pos")).alias("b"))
    return first.select(F.lit("house").alias("chamber"), "vote_key", "id",
                        tx.normalize_vote(F.col("b.vote")).alias("position"),
                        tx.party_letter(F.col("b.party")).alias("party"), *[f"b.{c}" for c in name])


def senate_positions(deduped: DataFrame, named: bool = False) -> DataFrame:
    """Deduplicated Senate rows with a member id; Yea/Nay become Yes/No."""
    pos = (F.when(F.col("vote") == "Yea", F.lit("Yes"))
           .when(F.col("vote") == "Nay", F.lit("No")).otherwise(F.col("vote")))
    return deduped.filter(F.col("id").isNotNull()).select(
        F.lit("senate").alias("chamber"), "vote_key", "id", pos.alias("position"), "party",
        *([F.col("last_name").alias("name")] if named else []))


def positions(house_ballots: DataFrame, senate_deduped: DataFrame, named: bool = False) -> DataFrame:
    """Positions of both chambers; ``named`` adds the name on the House ballot or Senate roster."""
    both = house_positions(house_ballots, named).unionByName(senate_positions(senate_deduped, named))
    return both.withColumn("congress", vote_congress(F.col("vote_key"), F.col("chamber")))


def vote_order(vote_key: Column) -> Column:
    """Sorts a chamber's votes in time: the numbers of the key, (year or Congress and session, vote)."""
    return F.regexp_extract_all(vote_key, F.lit(r"(\d+)"), F.lit(1)).cast("array<int>")


def member_vote_record(pos: DataFrame) -> DataFrame:
    p = F.col("position")
    return pos.groupBy("chamber", "id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(p == "Yes").alias("yes"),
        F.count_if(p == "No").alias("no"),
        F.count_if(p == "Present").alias("present"),
        F.count_if(p == "Not Voting").alias("not_voting"))


def attendance_by_congress(pos: DataFrame) -> DataFrame:
    return (pos.groupBy("chamber", "congress", "id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(F.col("position") == "Not Voting").alias("not_voting"))
        .withColumn("attendance", 1 - F.col("not_voting") / F.col("votes")))


def approx_members_per_congress(pos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per chamber and congress."""
    return pos.groupBy("chamber", "congress").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("members_est"))


def with_party_side(pos: DataFrame) -> DataFrame:
    """Yes and No positions on votes where the member's party has a majority side, with that side.

    The party's side is computed with a window over (chamber, vote, party) rather
    than a join back to a side table, so the ballots are shuffled once for the
    sides and once for the per-member totals. A window group is one party's
    ballots on one vote.
    """
    w = Window.partitionBy("chamber", "vote_key", "party")
    y = F.count_if(F.col("position") == "Yes").over(w)
    n = F.count_if(F.col("position") == "No").over(w)
    side = F.when(y > n, F.lit("Yes")).when(y < n, F.lit("No"))
    return (pos.filter(F.col("party").isNotNull()).withColumn("side", side)
            .filter(F.col("position").isin("Yes", "No") & F.col("side").isNotNull()))


def member_party_loyalty(pos: DataFrame) -> DataFrame:
    """How often each member votes with the majority side of their own party."""
    return (with_party_side(pos).groupBy("chamber", "id").agg(
        F.count(F.lit(1)).alias("counted"),
        F.count_if(F.col("position") == F.col("side")).alias("with_party"))
        .withColumn("loyalty", F.col("with_party") / F.col("counted")))


# --- pairwise agreement as blocked matrix products ---------------------------------

PAIR_SCHEMA = T.StructType([
    T.StructField("chamber", T.StringType()), T.StructField("id_a", T.StringType()),
    T.StructField("id_b", T.StringType()), T.StructField("common", T.LongType()),
    T.StructField("agree", T.LongType())])


def _pair_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Common and agreeing Yes/No votes for every member pair of one tile pair and vote block."""
    chamber = pdf["chamber"].iat[0]
    ta, tb = int(pdf["ta"].iat[0]), int(pdf["tb"].iat[0])
    votes = pd.Index(pdf["vote_key"].unique())
    col = votes.get_indexer(pdf["vote_key"])

    def matrix(tile):
        part = pdf[pdf["tile"] == tile]
        ids = pd.Index(np.sort(part["id"].unique()))
        m = np.zeros((len(ids), len(votes)), dtype=np.float32)
        m[ids.get_indexer(part["id"]), col[(pdf["tile"] == tile).to_numpy()]] = part["x"].to_numpy()
        return ids, m

    ids_a, xa = matrix(ta)
    ids_b, xb = (ids_a, xa) if ta == tb else matrix(tb)
    common = (xa != 0).astype(np.float32) @ (xb != 0).astype(np.float32).T
    dot = xa @ xb.T
    agree = (common + dot) / 2
    ia, ib = np.nonzero(common > 0)
    if ta == tb:
        keep = ids_a.to_numpy()[ia] < ids_b.to_numpy()[ib]
        ia, ib = ia[keep], ib[keep]
    a, b = ids_a.to_numpy()[ia], ids_b.to_numpy()[ib]
    lo, hi = np.where(a < b, a, b), np.where(a < b, b, a)
    return pd.DataFrame({"chamber": chamber, "id_a": lo, "id_b": hi,
                         "common": np.rint(common[ia, ib]).astype(np.int64),
                         "agree": np.rint(agree[ia, ib]).astype(np.int64)})


def vote_blocks_for(pos: DataFrame, target_rows: int) -> int:
    """Vote blocks per (chamber, congress) so one block holds about ``target_rows`` ballots."""
    return block_shape(pos, target_rows, 1 << 30)[0]


def block_shape(pos: DataFrame, target_rows: int, target_members: int) -> tuple[int, int]:
    """(vote blocks, member tiles) for the blocked products, from one small aggregate.

    Vote blocks keep a (chamber, congress, block) group near ``target_rows``
    ballots; member tiles keep a tile near ``target_members`` members, so a tile
    pair's matrices stay small however large a chamber's membership grows.
    """
    sizes = pos.groupBy("chamber", "congress").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("id", 0.05).alias("m"))
    row = sizes.agg(F.max("n").alias("n"), F.max("m").alias("m")).first()
    biggest, members = (row["n"] or 0), (row["m"] or 0)
    return max(1, math.ceil(biggest / target_rows)), max(1, math.ceil(members / target_members))


def member_pair_agreement(pos: DataFrame, min_common: int = 10, tiles: int | None = None,
                          target_rows: int = GROUP_ROWS, target_members: int = 2_000) -> DataFrame:
    """Agreement of every member pair of a chamber over votes where both voted Yes or No.

    Ballots are keyed by (chamber, congress, vote block) and replicated to the
    tile pairs their member belongs to; each group multiplies two member-by-vote
    matrices. Partial counts are then summed per pair. ``tiles`` defaults to the
    number that keeps each tile near ``target_members`` members. ``pos`` is read twice;
    pass a stored table.
    """
    blocks, auto_tiles = block_shape(pos, target_rows, target_members)
    tiles = tiles or auto_tiles
    yn = pos.filter(F.col("position").isin("Yes", "No")).select(
        "chamber", "congress", "vote_key", "id",
        F.when(F.col("position") == "Yes", 1.0).otherwise(-1.0).alias("x"),
        F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int").alias("tile"),
        F.pmod(F.xxhash64("vote_key"), F.lit(blocks)).cast("int").alias("vblock"))
    others = F.sequence(F.lit(0), F.lit(tiles - 1))
    spread = yn.select("*", F.explode(others).alias("other")).select(
        "chamber", "congress", "vblock", "vote_key", "id", "x", "tile",
        F.least("tile", "other").alias("ta"), F.greatest("tile", "other").alias("tb"))
    partial = spread.groupBy("chamber", "congress", "vblock", "ta", "tb").applyInPandas(
        _pair_block, PAIR_SCHEMA)
    summed = partial.groupBy("chamber", "id_a", "id_b").agg(
        F.sum("common").alias("common"), F.sum("agree").alias("agree"))
    return (summed.filter(F.col("common") >= min_common)
            .withColumn("agreement", F.col("agree") / F.col("common")))


def closest_members(pairs: DataFrame) -> DataFrame:
    """Each member's colleague of highest agreement, then most common votes, then smallest id."""
    both = pairs.select("chamber", F.col("id_a").alias("id"), F.col("id_b").alias("other"), "agreement", "common").unionByName(
        pairs.select("chamber", F.col("id_b").alias("id"), F.col("id_a").alias("other"), "agreement", "common"))
    return both.groupBy("chamber", "id").agg(
        F.min_by("other", F.struct(-F.col("agreement"), -F.col("common"), "other")).alias("closest_id"))


# --- connected groups of strongly agreeing members -----------------------------

def similarity_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every (chamber, id) with the smallest id reachable through ``edges``.

    Min-label propagation over both edge directions, with a pointer-jumping step
    (a node adopts its label's label) that shortens long chains. The edge list and
    each round's labels are written as tables in the session's shared checkpoint
    folder, so every round starts from stored data with a short plan.
    """
    kept = stored(edges.select("chamber", "id_a", "id_b"), "bloc-edges")
    both = stored(kept.select("chamber", F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
                  .unionByName(kept.select("chamber", F.col("id_b").alias("src"), F.col("id_a").alias("dst"))),
                  "bloc-edges-both")
    labels = stored(nodes.select("chamber", "id", F.col("id").alias("label")).distinct(), "bloc-labels")
    changed = 1
    while changed:
        proposals = (both.join(labels.withColumnRenamed("id", "src"), ["chamber", "src"])
                     .select("chamber", F.col("dst").alias("id"), "label"))
        merged = (labels.unionByName(proposals).groupBy("chamber", "id")
                  .agg(F.min("label").alias("label")))
        hop = merged.join(
            merged.select("chamber", F.col("id").alias("label"), F.col("label").alias("label2")),
            ["chamber", "label"], "left")
        new = stored(hop.select("chamber", "id", F.least("label", F.coalesce("label2", "label")).alias("label")),
                     "bloc-labels")
        changed = (new.alias("n").join(labels.alias("o"), ["chamber", "id"])
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
    sizes = labels.groupBy("chamber", "label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, ["chamber", "label"])
            .select("chamber", "id", F.col("label").alias("component"), "size"))


# --- ideal points -----------------------------------------------------

GRAM_SCHEMA = T.StructType([
    T.StructField("chamber", T.StringType()), T.StructField("congress", T.IntegerType()),
    T.StructField("gram", T.BinaryType())])

SCORE_SCHEMA = T.StructType([
    T.StructField("chamber", T.StringType()), T.StructField("congress", T.IntegerType()),
    T.StructField("idx", T.IntegerType()), T.StructField("dim1", T.DoubleType()),
    T.StructField("dim2", T.DoubleType()), T.StructField("rank", T.IntegerType())])


def _gram_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Column-centered partial Gram matrix M_b M_b^T of one vote block (as float64 bytes)."""
    m = int(pdf["members"].iat[0])
    votes = pd.Index(pdf["vote_key"].unique())
    x = np.zeros((m, len(votes)), dtype=np.float64)
    x[pdf["idx"].to_numpy(), votes.get_indexer(pdf["vote_key"])] = pdf["x"].to_numpy()
    x -= x.mean(axis=0, keepdims=True)
    g = x @ x.T
    return pd.DataFrame({"chamber": [pdf["chamber"].iat[0]], "congress": [int(pdf["congress"].iat[0])],
                         "gram": [g.tobytes()]})


def _leading_vectors(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sum the partial Gram matrices of one group and return its two leading eigenvectors.

    Each vector's largest entry is positive (near ties: that of the first member).
    ``rank`` says how many of the two carry any variation.
    """
    total = None
    for blob in pdf["gram"]:
        g = np.frombuffer(blob, dtype=np.float64)
        total = g.copy() if total is None else total + g
    m = int(round(math.sqrt(total.size)))
    vals, vecs = np.linalg.eigh(total.reshape(m, m))
    vals, vecs = vals[::-1][:2], vecs[:, ::-1][:, :2]
    if m == 1:
        vals, vecs = np.append(vals, 0.0), np.hstack([vecs, np.zeros((1, 1))])
    size = np.abs(vecs)
    lead = np.argmax(size > size.max(axis=0) - 1e-9, axis=0)
    vecs = vecs * np.where(vecs[lead, [0, 1]] < 0, -1.0, 1.0)
    rank = int((vals > max(vals[0] * 1e-11, 1e-9)).sum())
    return pd.DataFrame({"chamber": pdf["chamber"].iat[0], "congress": int(pdf["congress"].iat[0]),
                         "idx": np.arange(m, dtype=np.int32), "dim1": vecs[:, 0], "dim2": vecs[:, 1], "rank": rank})


def _singular_points(pos: DataFrame, target_rows: int) -> DataFrame:
    """First two left singular vectors of the column-centered Yes/No matrix, per chamber and congress.

    M[i, v] is 1 for Yes, -1 for No, 0 otherwise, over the members with any
    position in the group. M M^T is accumulated from vote blocks (each a dense
    members-by-votes matrix) and its top eigenvectors, the leading left singular
    vectors of M, are taken per group; a group's matrix is members by members, so
    its size is bounded by the chamber's membership, not by the number of votes.
    The first is signed so that members whose most frequent party is 'R' score
    positive on average.
    """
    members = pos.select("chamber", "congress", "id").distinct()
    w = Window.partitionBy("chamber", "congress").orderBy("id")
    indexed = members.withColumn("idx", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "members", F.count(F.lit(1)).over(Window.partitionBy("chamber", "congress")))
    blocks = vote_blocks_for(pos, target_rows)
    x = F.when(F.col("position") == "Yes", 1.0).when(F.col("position") == "No", -1.0).otherwise(0.0)
    cells = pos.join(indexed, ["chamber", "congress", "id"]).select(
        "chamber", "congress", "vote_key", "idx", "members", x.alias("x"),
        F.pmod(F.xxhash64("vote_key"), F.lit(blocks)).alias("vblock"))
    grams = cells.groupBy("chamber", "congress", "vblock").applyInPandas(_gram_block, GRAM_SCHEMA)
    points = grams.groupBy("chamber", "congress").applyInPandas(_leading_vectors, SCORE_SCHEMA)
    named = points.join(indexed, ["chamber", "congress", "idx"]).select("chamber", "congress", "id", "dim1", "dim2", "rank")
    party = (pos.filter(F.col("party").isNotNull())
             .groupBy("chamber", "congress", "id", "party").count()
             .groupBy("chamber", "congress", "id")
             .agg(F.min_by("party", F.struct(-F.col("count"), F.col("party"))).alias("party")))
    sign = (named.join(party, ["chamber", "congress", "id"], "left")
            .groupBy("chamber", "congress")
            .agg(F.avg(F.when(F.col("party") == "R", F.col("dim1"))).alias("r_mean"))
            .select("chamber", "congress",
                    F.when(F.col("r_mean") < -1e-12, F.lit(-1.0)).otherwise(F.lit(1.0)).alias("sign")))
    return named.join(sign, ["chamber", "congress"]).withColumn("dim1", F.col("dim1") * F.col("sign")).drop("sign")


def member_ideal_points(pos: DataFrame, target_rows: int = GROUP_ROWS) -> DataFrame:
    """Each member's place on one left-right scale per chamber and congress (see ``_singular_points``)."""
    return _singular_points(pos, target_rows).select("chamber", "congress", "id", F.col("dim1").alias("score"))


def member_ideal_points_2d(pos: DataFrame, target_rows: int = GROUP_ROWS) -> DataFrame:
    """As ``member_ideal_points`` with a second, orthogonal dimension; a dimension without variation is 0."""
    def dim(i: int) -> Column:
        c = F.col(f"dim{i}")
        return F.when((F.col("rank") >= i) & (F.abs(c) >= 1e-9), c).otherwise(0.0).alias(f"dim{i}")

    return _singular_points(pos, target_rows).select("chamber", "congress", "id", dim(1), dim(2))


# --- voting blocs --------------------------------------------------------------------

BLOC_SCHEMA = T.StructType([
    T.StructField("chamber", T.StringType()), T.StructField("congress", T.IntegerType()),
    T.StructField("id", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("bloc", T.IntegerType())])


def _optimal_1d_clusters(values: np.ndarray, k: int) -> np.ndarray:
    """Exact 1-D k-means (minimum within-cluster squared error) by dynamic programming.

    Returns the cluster of each value, clusters numbered from the lowest values up.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    v = values[order]
    k = max(1, min(k, n))
    s1 = np.concatenate([[0.0], np.cumsum(v)])
    s2 = np.concatenate([[0.0], np.cumsum(v * v)])

    best = np.full((k + 1, n + 1), np.inf)
    cut = np.zeros((k + 1, n + 1), dtype=np.int64)
    best[0, 0] = 0.0
    for c in range(1, k + 1):
        for j in range(c, n + 1):
            i = np.arange(c - 1, j)
            m = j - i
            total = s1[j] - s1[i]
            candidates = best[c - 1, i] + (s2[j] - s2[i]) - total * total / m
            pick = int(np.argmin(candidates))
            best[c, j], cut[c, j] = candidates[pick], i[pick]
    labels = np.zeros(n, dtype=np.int32)
    j = n
    for c in range(k, 0, -1):
        i = cut[c, j]
        labels[i:j] = c - 1
        j = i
    out = np.empty(n, dtype=np.int32)
    out[order] = labels
    return out


def voting_bloc_clusters(ideal_points: DataFrame, blocs: int = 2) -> DataFrame:
    """Split each chamber and congress into ``blocs`` voting blocs along the ideal-point scale.

    Members are clustered by their one-dimensional ideal point (the leading
    singular direction of their Yes/No record) with exact 1-D k-means; bloc 0 is
    the lowest-scoring group. Each group holds one chamber's members of one
    congress, so it is bounded by the chamber's size.
    """
    def cluster(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", kind="stable").reset_index(drop=True)
        pdf["bloc"] = _optimal_1d_clusters(pdf["score"].to_numpy(dtype=np.float64), blocs)
        return pdf[["chamber", "congress", "id", "score", "bloc"]]

    return ideal_points.groupBy("chamber", "congress").applyInPandas(cluster, BLOC_SCHEMA)
