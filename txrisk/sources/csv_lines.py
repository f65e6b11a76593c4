"""Delivered CSV files, kept as one row per text line, checked and loaded.

Each file's first line is its header. Headers are checked before any data is
read; a file missing a required column, or holding any malformed data line,
is rejected whole and recorded with the reason. Loaded values are bound to
columns by header name, so files may list their columns in any order and
carry extra columns.

Everything is column expressions over the lines: fields are extracted with a
regular expression that honours double quotes, and each line is joined to
its file's header (one row per file; adaptive execution broadcasts the header
table when it is small).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schema import CSV_COLUMNS, CSV_TYPES, OPTIONAL_CSV_COLUMNS, REQUIRED_CSV_COLUMNS
from txrisk.session import job_dir

# A comma and the field after it: either a double-quoted run (commas allowed inside) or
# anything up to the next comma. No match is empty, so an empty first field counts.
FIELD_PATTERN = r',("[^"]*"|[^,]*)'
# Whole-number text, for integer columns.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal number text, optional exponent, for DOUBLE columns.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INTEGER_COLUMNS = [c for c in CSV_COLUMNS if isinstance(CSV_TYPES[c], (T.IntegerType, T.ByteType))]
DOUBLE_COLUMNS = [c for c in CSV_COLUMNS if isinstance(CSV_TYPES[c], T.DoubleType)]
STRING_COLUMNS = [c for c in CSV_COLUMNS if isinstance(CSV_TYPES[c], T.StringType)]


def _strip_line_end(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def header_fields(line: Column) -> Column:
    """The names in a header: its line without a leading byte-order mark or a trailing carriage return, split on commas."""
    return F.split(F.regexp_replace(_strip_line_end(line), "^\ufeff", ""), ",", -1)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields and the header check.

    The header is line 1; names compare exactly, in any order.
    """
    cols = header_fields(F.col("line"))
    required = F.array(*[F.lit(c) for c in REQUIRED_CSV_COLUMNS])
    missing = F.array_sort(F.array_except(required, F.col("columns")))
    return (
        lines.where(F.col("line_no") == F.lit(1))
        .select("file_name", cols.alias("columns"))
        .select(
            "file_name",
            "columns",
            F.size("columns").cast("int").alias("n_columns"),
            missing.alias("missing_columns"),
            F.array_contains("columns", OPTIONAL_CSV_COLUMNS[0]).alias("has_optional"),
            (F.size(missing) == F.lit(0)).alias("valid"),
        )
    )


def csv_file_check(lines: DataFrame) -> DataFrame:
    """file_name, n_columns, missing_columns, has_optional, valid."""
    return file_headers(lines).select("file_name", "n_columns", "missing_columns", "has_optional", "valid")


def assert_headers_valid(check: DataFrame) -> None:
    """Fail if any header is invalid: names some files and the table that lists them all."""
    bad = check.where(~F.col("valid")).select("file_name", "missing_columns")
    first = bad.take(20)
    if first:
        detail = "; ".join(f"{r['file_name']}: missing {', '.join(r['missing_columns'])}" for r in first)
        raise ValueError(f"delivered files lack required columns: {detail}; all are listed in {listed(bad, 'invalid_headers')}")


def listed(files: DataFrame, name: str) -> str:
    """Write the full list of files behind an error, and return the table's path."""
    path = job_dir(files.sparkSession, name)
    files.write.parquet(path)
    return path


def split_fields(line: Column) -> Column:
    """Fields of a CSV line; double quotes around a field are removed."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(quoted, lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(F.split(line, ",", -1))


def parsed_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines with fields bound to columns by header name, and a malformed flag.

    Data lines are lines after the first that are not empty once a trailing
    carriage return is dropped. A line is malformed when its field count
    differs from the header's, an integer column present in the header is
    empty or not a whole number, or a DOUBLE column holds text that is not a
    decimal number. Every present column is checked, read later or not.
    """
    headers = headers if headers is not None else file_headers(lines)
    text = _strip_line_end(F.col("line"))
    data = lines.where(F.col("line_no") > F.lit(1)).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), text.alias("text")
    ).where(F.col("text") != F.lit(""))
    joined = data.join(headers.select("file_name", "columns", "n_columns", "valid"), "file_name")
    fields = split_fields(F.col("text"))
    joined = joined.withColumn("_fields", fields)
    raw = {}
    for c in CSV_COLUMNS:
        pos = F.array_position(F.col("columns"), F.lit(c)).cast("int")
        raw[c] = F.when(pos > F.lit(0), F.try_element_at(F.col("_fields"), pos))
    present = {c: F.array_contains(F.col("columns"), F.lit(c)) for c in CSV_COLUMNS}
    bad = F.size("_fields") != F.col("n_columns")
    for c in INTEGER_COLUMNS:
        ok = raw[c].rlike(INTEGER_PATTERN) & raw[c].try_cast(CSV_TYPES[c]).isNotNull()
        bad = bad | (present[c] & ~F.coalesce(ok, F.lit(False)))
    for c in DOUBLE_COLUMNS:
        empty = F.coalesce(raw[c] == F.lit(""), F.lit(True))
        bad = bad | (present[c] & ~empty & ~F.coalesce(raw[c].rlike(DECIMAL_PATTERN), F.lit(False)))
    typed = []
    for c in CSV_COLUMNS:
        v = F.when(raw[c] != F.lit(""), raw[c])
        if c in STRING_COLUMNS:
            typed.append(v.alias(c))
        else:
            typed.append(v.try_cast(CSV_TYPES[c]).alias(c))
    return joined.select(
        "file_name", "line_no", F.col("valid"), F.coalesce(bad, F.lit(True)).alias("malformed"), *typed
    )


def value_check(headers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: data lines, malformed lines, the first bad line, and whether it loads."""
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.count_if("malformed").alias("n_malformed"),
        F.min(F.when(F.col("malformed"), F.col("line_no"))).alias("first_bad_line"),
    )
    return headers.select("file_name", "valid").join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("n_data_lines"), F.lit(0)).cast("bigint").alias("n_data_lines"),
        F.coalesce(F.col("n_malformed"), F.lit(0)).cast("bigint").alias("n_malformed"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
        (F.col("valid") & (F.coalesce(F.col("n_malformed"), F.lit(0)) == F.lit(0))).alias("loadable"),
    )


def rejection_reasons(headers: DataFrame, check: DataFrame) -> DataFrame:
    """Files that are not loaded, with the reason."""
    return (
        check.where(~F.col("loadable"))
        .join(headers.select("file_name", "missing_columns"), "file_name")
        .select(
            "file_name",
            F.when(
                F.size("missing_columns") > F.lit(0),
                F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", ")),
            )
            .otherwise(
                F.concat(
                    F.col("n_malformed").cast("string"),
                    F.lit(" malformed lines, first at line "),
                    F.col("first_bad_line").cast("string"),
                )
            )
            .alias("reason"),
        )
    )


class CsvDelivery:
    """Check and load one set of delivered files, parsing every line once."""

    def __init__(self, lines: DataFrame):
        self.lines = lines
        self.headers = file_headers(lines).persist(StorageLevel.MEMORY_AND_DISK)
        self.parsed = parsed_lines(lines, self.headers).persist(StorageLevel.MEMORY_AND_DISK)
        self.check = value_check(self.headers, self.parsed).persist(StorageLevel.MEMORY_AND_DISK)

    def loaded(self) -> DataFrame:
        """Typed rows of every loadable file; repeated lines are all kept."""
        ok = self.check.where(F.col("loadable")).select("file_name")
        return self.parsed.join(ok, "file_name", "left_semi").select("file_name", "line_no", *CSV_COLUMNS)

    def rejected(self) -> DataFrame:
        return rejection_reasons(self.headers, self.check)

    def summary(self) -> DataFrame:
        """n_rows, n_files, n_rejected_files and fraud_rate of the load."""
        files = self.check.agg(
            F.count_if("loadable").alias("n_files"), F.count_if(~F.col("loadable")).alias("n_rejected_files")
        ).first()
        rows = self.loaded().agg(
            F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("isFraud").cast("double")).alias("fraud_rate")
        ).first()
        return self.lines.sparkSession.createDataFrame(
            [(rows["n_rows"], files["n_files"], files["n_rejected_files"], rows["fraud_rate"])],
            "n_rows bigint, n_files bigint, n_rejected_files bigint, fraud_rate double",
        )


# Header check of every delivered file.
CSV_FILE_CHECK_SQL = """
WITH h AS (
  SELECT file_name,
         string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), ''), ',') AS cols
  FROM tx_csv_lines WHERE line_no = 1
)
SELECT file_name, CAST(len(cols) AS INTEGER) AS n_columns,
       list_sort(list_filter(['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig',
                              'nameDest', 'oldbalanceDest', 'newbalanceDest', 'isFraud'],
                             lambda c: NOT list_contains(cols, c))) AS missing_columns,
       list_contains(cols, 'isFlaggedFraud') AS has_optional,
       len(list_filter(['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig',
                        'nameDest', 'oldbalanceDest', 'newbalanceDest', 'isFraud'],
                       lambda c: NOT list_contains(cols, c))) = 0 AS valid
FROM h
"""


def _csv_parsed_sql() -> str:
    ints = {"step": "INTEGER", "isFraud": "TINYINT", "isFlaggedFraud": "TINYINT"}
    doubles = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

    def raw(c: str) -> str:
        return f"CASE WHEN list_position(h.cols, '{c}') > 0 THEN d.fields[list_position(h.cols, '{c}')] END"

    checks = ["len(d.fields) <> len(h.cols)"]
    for c, t in ints.items():
        checks.append(
            f"(list_contains(h.cols, '{c}') AND NOT coalesce(regexp_full_match({raw(c)}, '[+-]?[0-9]+')"
            f" AND TRY_CAST({raw(c)} AS {t}) IS NOT NULL, false))"
        )
    for c in doubles:
        checks.append(
            f"(list_contains(h.cols, '{c}') AND coalesce({raw(c)}, '') <> ''"
            f" AND NOT regexp_full_match({raw(c)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))"
        )
    typed = []
    for c in CSV_COLUMNS:
        v = f"nullif({raw(c)}, '')"
        if c in ints:
            typed.append(f"TRY_CAST({v} AS {ints[c]}) AS {c}")
        elif c in doubles:
            typed.append(f"TRY_CAST({v} AS DOUBLE) AS {c}")
        else:
            typed.append(f"{v} AS {c}")
    required = ", ".join(f"'{c}'" for c in REQUIRED_CSV_COLUMNS)
    return f"""
WITH h AS (
  SELECT file_name,
         string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), ''), ',') AS cols
  FROM tx_csv_lines WHERE line_no = 1
),
hv AS (
  SELECT file_name, cols, len(list_filter([{required}], lambda c: NOT list_contains(cols, c))) = 0 AS valid
  FROM h
),
d AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
         list_transform(regexp_extract_all(regexp_replace(line, '\\r$', ''), '(?:^|,)("[^"]*"|[^,]*)', 1),
                        lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS fields
  FROM tx_csv_lines
  WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''
),
p AS (
  SELECT d.file_name, d.line_no, h.valid, ({' OR '.join(checks)}) AS malformed, {', '.join(typed)}
  FROM d JOIN hv AS h ON d.file_name = h.file_name
)
"""


_CSV_PARSED = _csv_parsed_sql()

# Per delivered file: data lines, malformed lines, first bad line, and whether it loads.
CSV_VALUE_CHECK_SQL = (
    _CSV_PARSED
    + """
SELECT hv.file_name,
       CAST(count(p.line_no) AS BIGINT) AS n_data_lines,
       CAST(coalesce(sum(CASE WHEN p.malformed THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_malformed,
       CAST(min(CASE WHEN p.malformed THEN p.line_no END) AS INTEGER) AS first_bad_line,
       hv.valid AND coalesce(sum(CASE WHEN p.malformed THEN 1 ELSE 0 END), 0) = 0 AS loadable
FROM hv LEFT JOIN p ON hv.file_name = p.file_name
GROUP BY hv.file_name, hv.valid
"""
)

# Typed rows of every loadable delivered file.
CSV_INGEST_SQL = (
    _CSV_PARSED
    + f"""
SELECT p.file_name, p.line_no, {', '.join('p.' + c for c in CSV_COLUMNS)}
FROM p
WHERE p.file_name IN (
  SELECT file_name FROM p GROUP BY file_name, valid HAVING valid AND sum(CASE WHEN malformed THEN 1 ELSE 0 END) = 0
)
"""
)

# Rows, loaded files, rejected files and fraud rate of the CSV load.
CSV_INGEST_PROFILE_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({CSV_INGEST_SQL}) AS a) AS n_rows,
       CAST(sum(CASE WHEN loadable THEN 1 ELSE 0 END) AS BIGINT) AS n_files,
       CAST(sum(CASE WHEN loadable THEN 0 ELSE 1 END) AS BIGINT) AS n_rejected_files,
       (SELECT avg(CAST(isFraud AS DOUBLE)) FROM ({CSV_INGEST_SQL}) AS b) AS fraud_rate
FROM ({CSV_VALUE_CHECK_SQL}) AS c
"""
