"""CSV and JSON exports with one file per key (per vote), and their read-back.

Each vote lands in its own directory ``<folder>/stem=<stem>/`` holding exactly one
part file: rows are shuffled once by stem for all formats, and every stem sits in
one task. A rerun replaces a vote's file whole and leaves other votes
untouched; write errors raise.

There are many small files, so what counts is the time that each takes. On a mounted disk
the tasks write the files themselves, to all folders at once: Spark's text writer starts
processes there to set each file's permissions, and moves the files one by one when a job
ends. It writes to object stores and HDFS, and to folders that it began.

CSV follows the spreadsheet convention: a header, quotes doubled, fields with
commas, quotes or line breaks quoted, null and '' both written as an empty field,
spaces kept. JSON is one array of records per file, nulls written as null,
non-ASCII unescaped.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from itertools import groupby
from typing import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quorum.sources import fs

# The function that writes files travels to the executors by value, so Python workers don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEM = "stem"
LINE = "line"
PART_FILE = "part-00000"
WRITERS = 8  # files that a task writes at the same time; on shared disks a file is mostly waiting
OWN_FOLDER = "_written_by_tasks"  # marks folders whose files tasks write themselves; readers skip it
UNSAFE = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""  # characters that Spark escapes in names of partition folders

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def writing_tasks(spark: SparkSession) -> int:
    """How many tasks write files. Named, as small files take time whatever their size, and Spark would join small partitions."""
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _file_writer(by: list[str], folders: list[str], extension: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes lines, which come file by file; each file gets its name, and so replaces an earlier one, once it is whole."""
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for key, lines in groupby(rows, key=lambda row: row[:-1]):
            names = [re.sub(UNSAFE, lambda m: f"%{ord(m[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__" for v in key]
            part = "/".join(f"{c}={name}" for c, name in zip(by, names))
            hidden = f".{uuid.uuid4().hex}"
            for folder in folders:
                os.makedirs(f"{folder}/{part}", exist_ok=True)
            made = []
            try:
                with ExitStack() as opened:
                    for folder in folders:
                        made.append(opened.enter_context(open(f"{folder}/{part}/{hidden}", "xb")))
                    for row in lines:
                        for file in made:
                            file.write(row[-1].encode() + b"\n")
                while made:
                    os.replace(made[-1].name, f"{os.path.dirname(made[-1].name)}/{PART_FILE}.{extension}")
                    made.pop()
            finally:
                for file in made:
                    os.remove(file.name)
        yield from ()

    return write


def _folders_of_tasks(spark: SparkSession, folders: Iterable[str]) -> tuple[list[str], list[str]]:
    """The folders whose files tasks write themselves, begun if new, and those left to Spark's writer."""
    own, others = [], []
    for folder in dict.fromkeys(folders):
        path = fs.mounted_path(spark, folder)
        if path and not (os.path.isdir(path) and os.listdir(path)):
            os.makedirs(path, exist_ok=True)
            open(f"{path}/{OWN_FOLDER}", "x").close()
        if path and os.path.exists(f"{path}/{OWN_FOLDER}"):
            own.append(path)
        else:
            others.append(folder)
    return own, others


def _write_by_spark(rows: DataFrame, by: list[str], folders: Iterable[str]) -> None:
    for folder in folders:
        (rows.select(*by, LINE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).text(folder))


def _run(rows: DataFrame, write: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> None:
    rows.mapInArrow(write, "done boolean").write.format("noop").mode("overwrite").save()


def write_lines(rows: DataFrame, by: list[str], folders: Iterable[str], extension: str) -> None:
    """Write column ``line`` of ``rows`` to a file for each value of ``by``, the same files in every folder.

    The rows of a file must lie together, in order, in one partition.
    """
    own, others = _folders_of_tasks(rows.sparkSession, folders)
    _write_by_spark(rows, by, others)
    if own:
        _run(rows.select(*by, LINE), _file_writer(by, own, extension))


def write_texts(rows: DataFrame, by: list[str], folders: dict[str, list[str]]) -> None:
    """Write whole files, one of each format for each row: its column of that name, to all ``folders`` of the format."""
    own = {}
    for fmt, places in folders.items():
        mine, others = _folders_of_tasks(rows.sparkSession, places)
        _write_by_spark(rows.withColumn(LINE, F.col(fmt)), by, others)
        if mine:
            own[fmt] = mine

    def write_part(part: tuple[pa.RecordBatch, str]) -> None:
        batch, fmt = part
        list(_file_writer(by, own[fmt], fmt)([batch.select([*by, fmt])]))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(WRITERS) as pool:
            for batch in batches:
                size = -(-batch.num_rows // WRITERS) or 1
                parts = [(batch.slice(at, size), fmt) for at in range(0, batch.num_rows, size) for fmt in own]
                list(pool.map(write_part, parts))  # raises what a part raised
        yield from ()

    if own:
        _run(rows.select(*by, *own), write)


def write_per_stem(df: DataFrame, stem: str, order: list[str], columns: list[str], folders: dict[str, list[str]]) -> None:
    """Write ``columns`` of ``df`` as one file per distinct ``stem`` to the folders of each format, 'csv' or 'json'.

    Each stem's rows are gathered into one array, for all formats at once; a stem is one
    vote, so the array holds at most one chamber's roll call.
    """
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                   *[F.col(c).alias(f"_v_{c}") for c in columns])))
    per_stem = (df.withColumn(STEM, F.col(stem)).repartition(writing_tasks(df.sparkSession), STEM)
                .groupBy(STEM).agg(ordered.alias("_rows")))

    def record(row: Column) -> Column:
        return F.struct(*[row[f"_v_{c}"].alias(c) for c in columns])

    # to_csv makes null of a row that has one column, and that empty.
    lines = F.transform("_rows", lambda r: F.coalesce(F.to_csv(record(r), CSV_WRITE_OPTIONS), F.lit("")))
    text = {"csv": F.concat(F.lit(",".join(columns) + "\n"), F.array_join(lines, "\n")),
            "json": F.to_json(F.transform("_rows", record), {"ignoreNullFields": "false"})}
    write_texts(per_stem.select(STEM, *[text[fmt].alias(fmt) for fmt in folders]), [STEM], folders)


def write_csv_per_stem(df: DataFrame, stem: str, order: list[str], columns: list[str],
                       *folders: str) -> None:
    """Write ``columns`` of ``df`` as one CSV file per distinct value of column ``stem`` to every folder."""
    write_per_stem(df, stem, order, columns, {"csv": list(folders)})


def read_csv_per_stem(spark: SparkSession, folder: str, columns: list[str],
                      stem_alias: str = "vote_key") -> DataFrame:
    """Read files written by ``write_csv_per_stem``; ``line`` is the 1-based record number."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField(STEM, T.StringType())])
    raw = (spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)
           .withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_seq", F.monotonically_increasing_id()))
    w = Window.partitionBy("_file").orderBy("_seq")
    return raw.select(
        F.col(STEM).alias(stem_alias),
        F.row_number().over(w).cast("int").alias("line"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def write_json_per_stem(df: DataFrame, stem: str, order: list[str], columns: list[str],
                        *folders: str) -> None:
    """Write one JSON array of records (keys ``columns``) per distinct ``stem`` to every folder."""
    write_per_stem(df, stem, order, columns, {"json": list(folders)})


def read_json_per_stem(spark: SparkSession, folder: str, schema: T.StructType,
                       stem_alias: str = "vote_key") -> DataFrame:
    """Read files written by ``write_json_per_stem``; ``position`` is the 0-based array index."""
    raw = spark.read.schema(T.StructType([T.StructField("value", T.StringType()),
                                          T.StructField(STEM, T.StringType())])) \
        .option("wholetext", "true").text(folder)
    parsed = raw.select(F.col(STEM).alias(stem_alias),
                        F.posexplode(F.from_json("value", T.ArrayType(schema))).alias("position", "r"))
    return parsed.select(stem_alias, F.col("position").cast("int").alias("position"), "r.*")


def write_empty_per_stem(stems: DataFrame, stem: str, columns: list[str], fmt: str, *folders: str) -> None:
    """Files without records: a CSV with its header alone, or an empty JSON array, for each ``stem``."""
    content = ",".join(columns) if fmt == "csv" else "[]"
    each = stems.select(F.col(stem).alias(STEM)).repartition(writing_tasks(stems.sparkSession), STEM)
    write_lines(each.withColumn(LINE, F.lit(content)), [STEM], folders, fmt)
