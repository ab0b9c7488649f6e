"""Parsing staged delimited staff lines into the typed 9-column staff table.

Two dialects, both pure Column expressions over a DataFrame of raw lines, so
they run in the JVM and parallelise with the input's partitions:

``plain``
    Split at every comma; quotes mean nothing. Field k fills column k; missing
    fields are NULL, extra fields are dropped, a field that is exactly ``\\N`` is
    NULL. Nothing is trimmed: header lines, byte-order marks and CRs are data.

``quoted``
    CSV: a file's first line equal to the header (ignoring a leading U+FEFF) and
    blank lines are skipped, a trailing CR is dropped, commas inside double
    quotes do not split, ``""`` inside quotes is one quote, and an unquoted empty
    field is NULL. A quote left open runs to the end of the line.

In both, ``Index`` is the field when it is only an optional sign and digits that
fit 32 bits, else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.session import create_database

# The nine staff columns, in file order.
STAFF_COLUMNS = (
    "Index", "User_Id", "First_Name", "Last_Name", "Sex", "Email", "Phone",
    "Date_of_birth", "Job_Title",
)
HEADER_LINE = ",".join(STAFF_COLUMNS)
STAFF_DDL = ", ".join(
    f"`{c}` {'INT' if c == 'Index' else 'STRING'}" for c in STAFF_COLUMNS
)

_INDEX_PATTERN = r"^[+-]?[0-9]+\z"
# A comma and the CSV field after it: plain runs and quoted ones, of which the last may
# stay open to the end of the line. Possessive, so that a long field needs no deep stack.
_CSV_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_QUOTED_RUN = r'"((?:[^"]++|"")*+)(?:"|\z)'


def index_value(text: Column) -> Column:
    """The field as INT when it is an optional sign and digits within 32 bits, else NULL."""
    return F.when(text.rlike(_INDEX_PATTERN), text.try_cast("int"))


def _typed(fields: Column, null_marker: bool) -> list[Column]:
    cols = []
    for k, name in enumerate(STAFF_COLUMNS):
        raw = F.get(fields, k)
        if null_marker:
            raw = F.when(raw != F.lit("\\N"), raw)
        cols.append((index_value(raw) if name == "Index" else raw).alias(name))
    return cols


def plain_fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def plain_columns(line: Column) -> list[Column]:
    return _typed(plain_fields(line), null_marker=True)


def parse_plain(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed staff row per input line, in the plain dialect."""
    return lines.select(*keep, *plain_columns(F.col(line_col)))


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^\ufeff", "")


def strip_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def is_header(line: Column) -> Column:
    """The line, without a leading U+FEFF and a trailing CR, is the header text."""
    return strip_bom(strip_trailing_cr(line)) == F.lit(HEADER_LINE)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(field, _QUOTED_RUN, "$1"), '""', '"')
    return (
        F.when(field.startswith('"'), inner)
        .when(field == "", F.lit(None).cast("string"))
        .otherwise(field)
    )


def quoted_fields(line: Column) -> Column:
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(tokens, _unquote)


def parse_quoted(
    lines: DataFrame,
    line_col: str = "line",
    line_no_col: str = "line_no",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed staff rows in the quoted dialect, skipping each file's header line and blank lines."""
    text = strip_trailing_cr(F.col(line_col))
    first_line_header = (F.col(line_no_col) == 1) & is_header(F.col(line_col))
    kept = lines.where(~first_line_header & (text != ""))
    return kept.select(*keep, *_typed(quoted_fields(text), null_marker=False))


def parse_staff(lines: DataFrame, dialect: str = "plain", keep: tuple[str, ...] = ()) -> DataFrame:
    if dialect == "plain":
        return parse_plain(lines, keep=keep)
    if dialect == "quoted":
        return parse_quoted(lines, keep=keep)
    raise ValueError(f"unknown dialect: {dialect}")



def stage_text_files(spark, path: str) -> DataFrame:
    """Staged delimited files as (file, line_no, line) rows, every line kept exactly.

    Each file is read whole (one row per file) and split at LF, so line numbers
    follow the file's own order however the input is partitioned. A final LF does
    not start another line; CRs stay in the line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"),
        F.regexp_replace(F.col("value"), "\n$", "").alias("_text"),
        (F.col("value") == "").alias("_empty"),
    )
    lines = files.where(~F.col("_empty")).select(
        "file", F.posexplode(F.split(F.col("_text"), "\n", -1)).alias("_pos", "line")
    )
    return lines.select("file", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def create_text_staging(spark, database: str, table: str, location: str) -> str:
    """A raw-lines table over delimited text files plus a typed plain-dialect view of it.

    The table is ``USING text`` (one ``value`` column per line) at ``location``;
    the view ``<table>_typed`` applies the plain dialect on read, so files dropped
    into the folder are queryable with the nine staff columns at once.
    """
    create_database(spark, database)
    raw = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {raw} (value STRING) USING text LOCATION '{location}'")
    typed = parse_plain(spark.table(raw), line_col="value")
    typed.createOrReplaceTempView(f"{table}_typed")
    return raw
