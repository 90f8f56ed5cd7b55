"""CSV and JSON sources and sinks, and outputs that replace each other as a whole.

CSV options keep text exactly: commas, double quotes and line breaks are quoted
with doubled quotes, leading and trailing spaces are kept, null is written as
an empty field and the empty string as a quoted empty field. JSON stage files
keep null fields, so a re-read restores every column.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts read from CSV files as missing values, besides the empty field.
NA_TOKENS = ("NA", "nan", "")
# In a column of numbers, this is a missing value too.
NOT_A_NUMBER = "NaN"

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# What the reader puts for a field with nothing in it, not even quotes, so that
# it can be told from the empty string; no text holds this control character.
_NOTHING = "\x00"

_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NOTHING,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType,
             na_tokens: Iterable[str] = NA_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header into ``schema``, matching columns by name.

    Every file may hold the columns in its own order, and others besides; a
    missing column is an error, and so is a record with too few or too many
    fields. The NA tokens become null, and ``NaN`` where numbers are expected. Whole numbers may be written as decimals
    (``2016.0``), as tools do whose integer columns have gaps. Any other value
    that does not fit its column stops the read and is named. Line ends may be
    LF, CRLF or CR alone, and a byte-order mark is dropped.

    Texts may hold line breaks, for which a file is read by one task. Where none
    do, ``multi_line=False`` lets Spark split large files.
    """
    reader = spark.read.options(**_CSV_READ).option("multiLine", multi_line)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():  # a look at each file's first line
        by_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
    parts = []
    for header, same in by_header.items():
        if missing := [f.name for f in schema.fields if f.name not in header]:
            raise ValueError(f"{same[0]} lacks the columns {missing}; it has {list(header)}")
        parts.append(reader.csv(same).select(*[_typed(f, list(na_tokens)) for f in schema.fields]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def _typed(field: T.StructField, na_tokens: list[str]) -> Column:
    """The text column of that name as the field's type."""
    is_text = isinstance(field.dataType, T.StringType)
    missing = na_tokens if is_text else [*na_tokens, NOT_A_NUMBER]
    text = F.when(~F.col(f"`{field.name}`").isin(missing), F.col(f"`{field.name}`"))
    if is_text:
        return text.alias(field.name)
    number = F.regexp_replace(text, r"\.0+$", "") if isinstance(field.dataType, T.IntegralType) else text
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), text))
    return F.coalesce(number.try_cast(field.dataType),
                      F.when(text.isNotNull(), wrong.cast(field.dataType))).alias(field.name)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of gzip-compressed CSV files, each with a header line."""
    df.write.mode(mode).options(**_CSV_WRITE, compression="gzip").csv(path)


def csv_read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``csv_sink`` with the schema it was written from."""
    return spark.read.options(**_CSV_READ).schema(schema).csv(path)


def replace_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as the CSV folder ``path``, in place of what was there.

    The rows are written beside ``path`` first, so a write that stops leaves the
    old output whole. The old output is then moved aside, to
    ``<path>.replaced-<time>``, for its owner to keep or delete. If a run stops
    just then, ``finish_replacing`` puts the new output in its place.
    """
    spark = df.sparkSession
    finish_replacing(spark, path)
    fs, target = _fs(spark, path.rstrip("/"))
    version = new_version_path("").removeprefix("/v=")
    beside = lambda kind: spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.{kind}-{version}")
    csv_sink(df, beside("new").toString())
    if fs.exists(target) and not fs.rename(target, beside("replaced")):
        raise OSError(f"{path} cannot be moved aside")
    if not fs.rename(beside("new"), target):
        raise OSError(f"the new output cannot be moved to {path}")


def finish_replacing(spark: SparkSession, path: str) -> None:
    """If a run stopped after it moved the old output ``path`` aside, move its new output there."""
    fs, target = _fs(spark, path.rstrip("/"))
    folder = fs.makeQualified(target).getParent()
    if fs.exists(target) or not fs.exists(folder):
        return
    aside = f"{target.getName()}.replaced-"
    versions = [f.getPath().getName().removeprefix(aside) for f in fs.listStatus(folder) if f.getPath().getName().startswith(aside)]
    for version in sorted(versions, reverse=True):
        new = f"{path.rstrip('/')}.new-{version}"
        if is_complete(spark, new):
            if not fs.rename(_fs(spark, new)[1], target):
                raise OSError(f"the new output cannot be moved to {path}")
            return


def json_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON Lines, keeping null fields."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def json_read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by ``json_sink`` with a declared schema."""
    return spark.read.schema(schema).option("allowNonNumericNumbers", "true").json(path)


# Versioned outputs -------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Location, bytes and time of change of the file ``path`` or of every file in that folder."""
    fs, jpath = _fs(spark, path)
    return [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(jpath) if f.isFile()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_version_path(root: str) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9))
    return f"{root.rstrip('/')}/v={stamp}-{now % 10**9:09d}-{uuid.uuid4().hex[:6]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, or None.

    A version that is still being written has no ``_SUCCESS`` marker and is
    ignored, so readers switch from one complete output to the next at once.
    """
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v=") and is_complete(spark, f"{root.rstrip('/')}/{name}"):
            return f"{root.rstrip('/')}/{name}"
    return None
