"""Suggests members for ballot names that no member id could be found for.

Names are compared by edit distance. A name cut into one piece more than the edits allowed
keeps at least one piece whole, so only names that share a piece are compared: a plain
equality join finds every pair, and no name meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.functions import text as tx

# Two names may differ by a quarter of the longer one's length, k edits. That length is not
# known from one name alone, but leaves few values of k: from length/4 to length/3.
EDITS = "sequence(length(name) div 4, length(name) div 3)"
START = "int({} * length(name) div (k + 1))"
PIECES = f"""flatten(transform({EDITS}, k -> transform(sequence(0L, k), i -> struct(
    k, substring(name, {START.format('i')} + 1, {START.format('(i + 1)')} - {START.format('i')}) AS piece))))"""
# Every part of a name that can be a piece of one with up to k characters more or less.
PARTS = f"""flatten(flatten(transform({EDITS}, k -> transform(
    sequence(greatest(1L, (length(name) - k) div (k + 1)), (length(name) + 2 * k) div (k + 1)), size ->
        transform(sequence(1L, greatest(1L, length(name) - size + 1)), start -> struct(k, substring(name, int(start), int(size)) AS piece))))))"""


def allowed_edits(a: Column, b: Column) -> Column:
    return F.floor(F.greatest(F.length(a), F.length(b)) / 4)


def missing_id_candidates(archive: DataFrame) -> DataFrame:
    """Likely members for each chamber, name and state without an id, best first.

    ``archive``: chamber, name, id, state, a row per ballot. A name without a state may
    belong to a member of any state. Names that are null or empty once cleaned are ignored.
    """
    ballots = archive.select("chamber", tx.ballot_name_key(F.col("name")).alias("name"), "state", "id").filter("name <> ''")
    unknown = ballots.filter("id IS NULL").groupBy("chamber", "name", "state").agg(F.count("*").alias("ballots"))
    known = ballots.filter("id IS NOT NULL").select("id", "name", "state").distinct()
    indexed = known.select("id", F.col("name").alias("known_name"), F.explode(F.array_distinct(F.array("state", F.lit("")))).alias("state"),
                           F.explode(F.array_distinct(F.expr(PIECES))).alias("key"))
    asked = unknown.select("*", F.explode(F.array_distinct(F.expr(PARTS))).alias("key"))
    pairs = asked.join(indexed, ["state", "key"]).select("chamber", "name", "state", "ballots", "id", "known_name").distinct()
    distance = F.levenshtein("name", "known_name")
    best = pairs.filter(distance <= allowed_edits(F.col("name"), F.col("known_name"))).groupBy(
        "chamber", "name", "state", "ballots", "id").agg(F.min(distance).alias("distance"))
    order = Window.partitionBy("chamber", "name", "state").orderBy("distance", "id")
    return best.select("chamber", F.col("name").alias("cleaned_name"), "state", "id", "distance",
                       F.row_number().over(order).alias("rank"), "ballots")
