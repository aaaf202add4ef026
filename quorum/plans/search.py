"""A search index over the vote catalogue: which votes hold a word, the most telling ones first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorum.functions import text as tx

WORD = r"[\p{L}\p{Nd}]+"
SHELVES = 64  # folders of the index; a word is in one of them
INDEX_SCHEMA = "word string, vote_key string, count long, weight double, rank int, shelf int"


def words(text: str) -> F.Column:
    """The words of a text: runs of letters and digits, in lower case and without accents."""
    plain = tx.fold_diacritics(F.lower(F.coalesce(text, F.lit(""))))
    return F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))


def search_index(catalogue: DataFrame) -> DataFrame:
    """word, vote_key, count, weight (count * ln(all votes / votes with the word)), rank among the word's votes.

    ``catalogue``: vote_key, vote_date, bill, question. Some words are in every vote, so a
    word's votes aren't ranked in one task: those of one weight and day are numbered on their
    own, behind as many votes as come before that day.
    """
    votes = catalogue.count()
    found = catalogue.select("vote_key", "vote_date", F.explode(F.concat(words("bill"), words("question"))).alias("word")).groupBy(
        "word", "vote_key", "vote_date").agg(F.count("*").alias("count"))
    holding = found.groupBy("word").agg(F.count("*").alias("holding"))
    weighed = found.join(holding, "word").withColumn("weight", F.col("count") * F.log(F.lit(votes) / F.col("holding")))
    order = Window.partitionBy("word").orderBy(F.desc("weight"), F.desc_nulls_last("vote_date"))
    days = weighed.groupBy("word", "weight", "vote_date").agg(F.count("*").alias("own")).select(
        "word", F.col("weight").alias("w"), F.col("vote_date").alias("day"),
        F.coalesce(F.sum("own").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("word", "weight", "vote_date").orderBy("vote_key"))
    ranked = weighed.withColumn("place", place).join(days.withColumnRenamed("word", "known"), (F.col("word") == F.col("known"))
                                                     & (F.col("weight") == F.col("w")) & F.col("vote_date").eqNullSafe(F.col("day")))
    return ranked.select("word", "vote_key", "count", "weight", (F.col("before") + F.col("place")).cast("int").alias("rank"))


def shelf(word: F.Column) -> F.Column:
    return F.pmod(F.crc32(word.cast("binary")), F.lit(SHELVES)).cast("int")


def write_index(index: DataFrame, folder: str) -> None:
    """Store the index, replacing the one in ``folder``. Each shelf is a folder, its words are in order."""
    (index.withColumn("shelf", shelf(F.col("word"))).repartition("shelf").sortWithinPartitions("shelf", "word", "rank")
     .write.mode("overwrite").partitionBy("shelf").parquet(folder))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(folder)


def find_votes(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """Votes with any word of ``query``, best first: vote_key, score. Reads only the words' shelves."""
    asked = spark.range(1).select(F.array_distinct(words(F.lit(query))).alias("words")).first()["words"]
    shelves = [r.s for r in spark.createDataFrame([(w,) for w in asked], "word string").select(shelf(F.col("word")).alias("s")).distinct().collect()]
    return (read_index(spark, folder).filter(F.col("shelf").isin(shelves) & F.col("word").isin(asked))
            .groupBy("vote_key").agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), "vote_key"))
