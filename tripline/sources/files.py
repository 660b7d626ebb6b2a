"""File readers for raw monthly trip files, lake months and stored tables.

Locations are URIs, so the same calls read local folders and object stores
alike.  A gzip file cannot be split, so many months are read in one job and
Spark spreads the files over tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from tripline.functions import file_name_from_path, to_nullable_int

# Text that pandas' CSV reader treats as missing by default; the inferring
# reader turns these into NULL in text columns, as the pandas flows did.
PANDAS_MISSING_MARKERS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN",
                          "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
                          "None", "n/a", "nan", "null")

INDEX_COLUMN = "_c0"

# Spark reads both an unquoted empty field and a quoted empty string as NULL
# unless the NULL marker is something else.  With this marker (a NUL
# character, which trip text never holds) an empty field reads as NULL and
# ``""`` reads as the empty string, exactly as the writers below store them.
EXACT_TEXT_NULL = "\u0000"


def _as_list(uris: str | Iterable[str]) -> list[str]:
    return [uris] if isinstance(uris, str) else list(uris)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def parquet_scan(spark: SparkSession, uris: str | Iterable[str]) -> DataFrame:
    """Read Parquet files with the schema stored in their footers."""
    return spark.read.parquet(*_as_list(uris))


def csv_scan_strings(spark: SparkSession, uris: str | Iterable[str]) -> DataFrame:
    """Read CSV with a header, every column as text, blanks and case kept.

    Only an empty field reads as NULL; a quoted empty string stays an empty
    string and ``NA`` stays the text ``NA``.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("nullValue", EXACT_TEXT_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(_as_list(uris))
    )


def csv_scan_inferred(
    spark: SparkSession, uris: str | Iterable[str], prefers_decimal: bool = False
) -> DataFrame:
    """Read CSV with a header and detected column types.

    An unnamed leading index column, as written by a pandas round trip, is
    dropped.  Text columns map pandas' missing markers (``NA``, ``N/A`` ...)
    to NULL.  With ``prefers_decimal`` fractional numbers become decimals, so
    ids written ``123.0`` stay exact.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    df = reader.option("inferSchema", True).csv(_as_list(uris))
    if prefers_decimal:
        df = reader.schema(fractions_as_decimals(df.schema)).csv(_as_list(uris))
    if INDEX_COLUMN in df.columns:
        df = df.drop(INDEX_COLUMN)
    markers = list(PANDAS_MISSING_MARKERS)
    return df.select(
        *[
            F.when(~F.col(f.name).isin(markers), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def fractions_as_decimals(schema: StructType) -> StructType:
    """``schema`` with exact decimals in place of its floating point columns."""
    return StructType([
        StructField(f.name, DecimalType(38, 9) if isinstance(f.dataType, DoubleType) else f.dataType) for f in schema.fields
    ])


def text_schema(columns: Sequence[str]) -> StructType:
    """A schema of nullable text columns with the given names, in order."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_raw_csv(
    spark: SparkSession,
    uris: str | Iterable[str],
    columns: Sequence[str] | str,
    recursive: bool = False,
) -> DataFrame:
    """Read raw monthly CSV files whose header must name exactly the declared columns.

    ``columns`` is a list of names (every value stays text) or a DDL schema
    (values are read with its types; a value that does not fit fails the
    read).  The header is checked against the declared names
    (``enforceSchema`` off), so a file with other or reordered columns fails
    the read instead of being bound by position.  Each row gets
    ``source_file``, the monthly file name found in its path.
    """
    schema = columns if isinstance(columns, str) else text_schema(columns)
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("nullValue", EXACT_TEXT_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    df = reader.csv(_as_list(uris))
    return df.withColumn("source_file", file_name_from_path(F.col("_metadata.file_path")))


def lake_month_scan(spark: SparkSession, lake: str, feed: str, year: int, month: int) -> DataFrame:
    """Read one month of one feed from the lake laid out as ``{lake}/{feed}/year=/month=``.

    The predicate is on the partition columns, so only that month's folder is listed and read.
    """
    return spark.read.parquet(f"{lake.rstrip('/')}/{feed}").where(
        (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))
    )


def _as_type(column: str, stored: str, dtype: str, strict: bool):
    value = F.col(column)
    if stored == dtype or dtype not in ("bigint", "int", "smallint", "tinyint"):
        return value.cast(dtype)
    if stored in ("double", "float"):
        value = F.when(~F.isnan(value), value)
    # Through a decimal, so 264.0 is 264.
    return to_nullable_int(value, strict=strict).cast(dtype)


def parquet_scan_typed(
    spark: SparkSession, uris: str | Iterable[str], types: dict[str, str], strict: bool = False, file_column: str | None = None
) -> DataFrame:
    """Read Parquet files whose column types differ between files, as one frame of the declared types.

    Monthly files do not always agree (an id written ``int64`` one month and
    ``double`` the next), and a single scan then fails.  One footer of each
    location tells its types; locations that agree are read by one scan and
    cast to ``types``: whole-number floats become integers, NaN becomes NULL, and
    a column missing from a file is NULL.  A value that is not a whole number
    becomes NULL too, or fails the job when ``strict``.  Pass monthly files or
    folders.  ``file_column`` names a column for the monthly file in each row's path.
    """
    alike: dict[str, list[str]] = {}
    for uri in _as_list(uris):
        alike.setdefault(spark.read.parquet(uri).schema.json(), []).append(uri)
    frames = []
    for schema, group in alike.items():
        part = spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*group)
        stored = dict(part.dtypes)
        columns = [(_as_type(c, stored[c], t, strict) if c in stored else F.lit(None).cast(t)).alias(c) for c, t in types.items()]
        if file_column:
            columns.append(file_name_from_path("_metadata.file_path").alias(file_column))
        frames.append(part.select(*columns))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every column of a catalog table."""
    return spark.table(name)


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table that stays in a database, split into ``num_partitions`` range reads on a numeric column."""
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties or {},
    )
