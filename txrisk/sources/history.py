"""Load the transaction history from one CSV file, however large.

The header is read alone and checked first. The file is then read in splits by as many
tasks as it has, with a schema in the header's own order, and stored as a table. A value
that doesn't fit its column's type fails the load, and nothing is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schema import CSV_COLUMNS, CSV_TYPES
from txrisk.session import path_exists
from txrisk.sources.csv_lines import DECIMAL_PATTERN, INTEGER_PATTERN, assert_headers_valid, csv_file_check, header_fields

#: A header longer than this is no header; reading stops there.
LONGEST_HEADER = 1 << 20


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of the file at ``path``, without reading further."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        line = jvm.org.apache.hadoop.io.Text()
        jvm.org.apache.hadoop.util.LineReader(stream).readLine(line, LONGEST_HEADER, LONGEST_HEADER)
        return line.toString()
    finally:
        stream.close()


def files_under(spark: SparkSession, path: str) -> list[str]:
    """The data files that ``path`` names (a file, a folder or a pattern), as Spark would read them.

    Raises ``FileNotFoundError`` when there is nothing at ``path``.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return sorted(spark.read.text(path).inputFiles())


def fitting(column: str, text: Column) -> Column:
    """``text`` as the type of ``column``; empty is NULL, and anything that doesn't fit is an error that names it."""
    kind = CSV_TYPES[column]
    text = F.when(text != "", text)
    if isinstance(kind, T.StringType):
        return text
    pattern = DECIMAL_PATTERN if isinstance(kind, T.DoubleType) else INTEGER_PATTERN
    value = F.when(text.rlike(pattern), text.try_cast(kind))
    wrong = F.concat(F.lit(f"{column} is no {kind.simpleString()}: "), F.left(text, F.lit(100)))
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(F.raise_error(wrong).cast(kind))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every data line of the one CSV file at ``path`` as a typed transaction.

    Columns bind by the names in the header, in any order; further columns are ignored
    and a missing optional one is NULL. Raises ``FileNotFoundError``, or ``ValueError`` when
    a required column is missing or there are several files, before a data line is read.
    A bad value is an error once its column is computed; ``load_history`` computes all.
    """
    files = files_under(spark, path)
    if len(files) != 1:
        raise ValueError(f"{path} holds {len(files)} files, not one")
    header = spark.createDataFrame([(files[0], 1, header_line(spark, files[0]))], "file_name string, line_no int, line string")
    assert_headers_valid(csv_file_check(header))
    names = header.select(header_fields(F.col("line"))).first()[0]
    # By position: names in the file may repeat or be unknown.
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    lines = spark.read.csv(path, schema, header=True, mode="FAILFAST", escape='"')
    return lines.select(*((fitting(c, F.col(f"c{names.index(c)}")) if c in names else F.lit(None).cast(CSV_TYPES[c])).alias(c) for c in CSV_COLUMNS))


def load_history(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load the CSV file at ``path`` into a table at ``target``, replacing what was there, and return the table.

    Fails as ``read_history`` does, and on any value that doesn't fit its column or line
    with too few or too many fields; such a load stores nothing.
    """
    read_history(spark, path).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
