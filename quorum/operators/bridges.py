"""Ranks the members who link the two parties."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # so that workers needn't have this package


def stationary_shares(sources: np.ndarray, targets: np.ndarray, size: int, follow: float) -> np.ndarray:
    """How often an endless random walk visits each of ``size`` nodes.

    With probability ``follow`` it takes one of the node's links, else, and from nodes
    without links, it jumps to any node.
    """
    links = np.bincount(sources, minlength=size)
    share = np.full(size, 1 / size)
    for _ in range(math.ceil(-40 / math.log(follow))):  # what is left of the start is below rounding errors
        along = np.bincount(targets, share[sources] / links[sources], minlength=size)
        share = follow * (along + share[links == 0].sum() / size) + (1 - follow) / size
    return share


def party_bridges(members: DataFrame, pairs: DataFrame, closest: int = 5, follow: float = 0.85) -> DataFrame:
    """Members of both major parties by how much the other party's members side with them.

    ``members``: chamber, id, party. ``pairs``: chamber, id_a, id_b, common, agreement. Each
    member points to the ``closest`` ones of the other party. ``backers`` counts who points to
    a member, ``score`` is the member's share of a random walk along the pointers. The walk
    needs a chamber's members and pointers in one task: some ten thousand, however many votes.
    """
    nodes = members.filter(F.col("party").isin("D", "R")).select("chamber", "id", "party")
    both = pairs.select("chamber", F.col("id_a").alias("id"), F.col("id_b").alias("other"), "agreement", "common").unionByName(
        pairs.select("chamber", F.col("id_b").alias("id"), F.col("id_a").alias("other"), "agreement", "common"))
    order = Window.partitionBy("chamber", "id").orderBy(F.desc("agreement"), F.desc("common"), "other")
    pointers = (both.join(nodes, ["chamber", "id"])
                .join(nodes.select("chamber", F.col("id").alias("other"), F.col("party").alias("other_party")), ["chamber", "other"])
                .filter("party <> other_party").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= closest)
                .groupBy("chamber", "id").agg(F.collect_list("other").alias("others")))

    def rank(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("id", ignore_index=True)
        place = pd.Index(own["id"])
        others = own["others"].map(len)
        targets = place.get_indexer(np.concatenate([*own["others"], np.array([], dtype=object)]))
        sources = np.repeat(np.arange(len(own)), others)
        return own[["chamber", "id", "party"]].assign(backers=np.bincount(targets, minlength=len(own)),
                                                      score=stationary_shares(sources, targets, len(own), follow))

    linked = nodes.join(pointers, ["chamber", "id"], "left").withColumn("others", F.coalesce("others", F.array().cast("array<string>")))
    return linked.groupBy("chamber").applyInPandas(rank, "chamber string, id string, party string, backers long, score double")
