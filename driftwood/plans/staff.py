"""Staff warehouse queries: load staged delimited lines into a catalog table and report on it.

The staged lines (``staff_lines``: file, line_no, line) are parsed with the plain
dialect unless a query says quoted. Every answer is a lazy DataFrame; the load
and report jobs also write their results (a catalog table, a text report).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import frequency, staff as staff_ops
from driftwood.session import create_database, run_folder, sql_name
from driftwood.sources import delimited
from driftwood.sources.tables import read_table

LINES_TABLE = "staff_lines"
STAFF_DATABASE = "staff_warehouse"


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged staff lines table."""
    return read_table(spark, data_dir, LINES_TABLE)


def plain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table in the plain dialect (split at every comma)."""
    return delimited.parse_plain(staged_lines(spark, data_dir))


def quoted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table in the quoted CSV dialect."""
    return delimited.parse_quoted(staged_lines(spark, data_dir))


def staff_plain_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line parsed in the plain dialect, with its file and line number."""
    return delimited.parse_plain(staged_lines(spark, data_dir), keep=("file", "line_no"))


def staff_quoted_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines parsed as quoted CSV, header and blank lines skipped."""
    return delimited.parse_quoted(staged_lines(spark, data_dir), keep=("file", "line_no"))


def count_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows per Sex value (NULL a group)."""
    return frequency.count_by(plain_table(spark, data_dir), "Sex")


def count_by_sex_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows per Sex value in the quoted dialect."""
    return frequency.count_by(quoted_table(spark, data_dir), "Sex")


def count_by_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job title with its row count, most frequent first, numbered."""
    return frequency.frequency_list(plain_table(spark, data_dir), "Job_Title")


def top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent job titles."""
    return frequency.top_values(plain_table(spark, data_dir), "Job_Title", 3)


def top_job_titles_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent job titles in the quoted dialect."""
    return frequency.top_values(quoted_table(spark, data_dir), "Job_Title", 3)


def repeated_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """First names on more than one row, most frequent first, numbered."""
    return frequency.repeated_values_ranked(plain_table(spark, data_dir), "First_Name")


def repeated_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids on more than one row."""
    return frequency.repeated_values(plain_table(spark, data_dir), "User_Id")


def job_title_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows per (job title, sex) pair."""
    return frequency.count_by(plain_table(spark, data_dir), ["Job_Title", "Sex"])


def staff_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records staged more than once (all columns but Index)."""
    return staff_ops.duplicate_records(plain_table(spark, data_dir))


def staff_bad_lines(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Lines that fail validation, also written to a rejects table; returns the table as written."""
    bad = staff_ops.bad_lines(staged_lines(spark, data_dir))
    target = rejects_dir or os.path.join(run_folder(spark, "staff_bad_lines"), "rejects")
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def staff_preview_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten whole rows of the staff table (a preview, so which rows is open)."""
    return plain_table(spark, data_dir).limit(10)


def staff_first_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and User_Id of any five rows of the staff table."""
    return plain_table(spark, data_dir).select("Index", "User_Id").limit(5)


def create_staff_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Create the database if absent and the 9-column staff table; returns its qualified name.

    Qualified names leave the session's current database alone.
    """
    create_database(spark, database)
    name = f"`{database}`.`{table}`"
    spark.sql(
        f"CREATE TABLE {name} ({delimited.STAFF_DDL}) USING parquet LOCATION '{location}'"
    )
    return name


def load_staff_lines(spark: SparkSession, lines: DataFrame, table_name: str) -> None:
    """Append the plain-dialect rows of the staged lines to the table; the lines stay in place."""
    rows = delimited.parse_plain(lines).select(*delimited.STAFF_COLUMNS)
    rows.write.mode("append").insertInto(table_name)


def staff_load_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Create the staff database and table, load every staged line once, return the table."""
    folder = run_folder(spark, "staff_load")
    table = table or f"employee_{sql_name(os.path.basename(folder))}"
    name = create_staff_table(spark, STAFF_DATABASE, table, os.path.join(folder, "table"))
    load_staff_lines(spark, staged_lines(spark, data_dir), name)
    return spark.table(name)


def staff_report_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Load the staff table, write the four answers as a text report, return its lines."""
    table = staff_load_job(spark, data_dir)
    first_ids = table.select("Index", "User_Id").limit(5)
    by_sex = frequency.count_by(table, "Sex")
    top_titles = frequency.top_values(table, "Job_Title", 3)
    repeated = frequency.repeated_values_ranked(table, "First_Name")
    lines = staff_ops.report_lines(first_ids, by_sex, top_titles, repeated)
    target = report_dir or os.path.join(run_folder(spark, "staff_report"), "report")
    lines.write.mode("errorifexists").parquet(os.path.join(target, "lines"))
    written = spark.read.parquet(os.path.join(target, "lines"))
    # Sorted output: part files follow each other in section and position order.
    written.orderBy("section", "position").select("line").write.mode("errorifexists").text(
        os.path.join(target, "report.txt")
    )
    return written.select(F.col("section"), F.col("position"), F.col("line"))


def staff_clean_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a typed staff table with one record per user id, and a table of rejected lines; return the first."""
    target = out_dir or run_folder(spark, "staff_clean")
    checked = staff_ops.checked_records(staged_lines(spark, data_dir))
    checked.where("reason is not null").select("file", "line_no", "line", "reason") \
        .write.mode("errorifexists").parquet(os.path.join(target, "rejects"))
    staff_ops.latest_records(checked.where("reason is null")).write.mode("errorifexists").parquet(os.path.join(target, "staff"))
    return spark.read.parquet(os.path.join(target, "staff"))
