"""Streams of arriving monthly trip files.

The file source remembers every file it has read in the query's checkpoint,
so each file is processed exactly once across stops and restarts.  Each row
carries ``source_file``, the monthly file name found in its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions import file_name_from_path
from tripline.sources.files import EXACT_TEXT_NULL


def file_stream(
    spark: SparkSession,
    landing: str,
    file_format: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files landing under ``landing`` (searched recursively).

    CSV files must have a header naming the declared columns: the header is
    checked against the schema (``enforceSchema`` off), so a file with other
    columns fails the query instead of being read by position.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        reader = (
            reader.option("header", True)
            .option("multiLine", True)
            .option("enforceSchema", False)
            .option("nullValue", EXACT_TEXT_NULL)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
        )
    stream = reader.format(file_format).load(landing)
    return stream.withColumn("source_file", file_name_from_path(F.col("_metadata.file_path")))
