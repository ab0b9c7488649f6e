"""Staff-table checks and reports: bad lines, duplicate records, report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.operators.barrier import evaluate_once
from driftwood.sources.delimited import (
    STAFF_COLUMNS,
    index_value,
    is_header,
    parse_quoted,
    plain_fields,
    quoted_fields,
    strip_trailing_cr,
)

# Bad-line reasons, in the order they are tested.
HEADER = "header"
BLANK = "blank"
SHORT = "short"
LONG = "long"
BAD_INDEX = "bad_index"

# Reasons to reject a record from the clean table.
WRONG_FIELDS = "wrong_fields"
NO_USER_ID = "no_user_id"


def bad_lines(lines: DataFrame) -> DataFrame:
    """Staged lines that do not hold one clean plain-dialect record, with the first reason."""
    fields = plain_fields(F.col("line"))
    n = F.size(fields)
    reason = (
        F.when(is_header(F.col("line")), F.lit(HEADER))
        .when(F.col("line") == "", F.lit(BLANK))
        .when(n < len(STAFF_COLUMNS), F.lit(SHORT))
        .when(n > len(STAFF_COLUMNS), F.lit(LONG))
        .when(index_value(F.get(fields, 0)).isNull(), F.lit(BAD_INDEX))
    )
    flagged = lines.select("file", "line_no", n.cast("int").alias("fields"), reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def duplicate_records(staff: DataFrame) -> DataFrame:
    """Records (all columns but Index, non-NULL User_Id) staged two or more times."""
    cols = [c for c in STAFF_COLUMNS if c != "Index"]
    grouped = staff.where(F.col("User_Id").isNotNull()).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("copies") >= 2)


def _shown(value) -> F.Column:
    return F.coalesce(value.cast("string"), F.lit("null"))


def report_lines(first_ids: DataFrame, by_sex: DataFrame, top_titles: DataFrame,
                 repeated_names: DataFrame) -> DataFrame:
    """The four warehouse answers as (section, position, line) label-value lines.

    A NULL Index prints 0 and a NULL string prints ``null``. Sections 1 and 2 have
    no fixed order; positions number their lines in whatever order they arrive.
    """
    from driftwood.operators.sequence import with_positions

    s1 = with_positions(
        first_ids.select(
            F.format_string("Index: %s, User Id: %s",
                            F.coalesce(F.col("Index"), F.lit(0)).cast("string"),
                            _shown(F.col("User_Id"))).alias("line")
        ),
        [F.col("line").asc()],
    ).select(F.lit(1).alias("section"), "position", "line")
    s2 = with_positions(
        by_sex.select(
            F.format_string("Sex: %s, Count: %s", _shown(F.col("Sex")),
                            F.col("Count").cast("string")).alias("line")
        ),
        [F.col("line").asc()],
    ).select(F.lit(2).alias("section"), "position", "line")
    s3 = top_titles.select(
        F.lit(3).alias("section"),
        F.col("rank").cast("int").alias("position"),
        F.format_string("Job Title: %s, Count: %s", _shown(F.col("Job_Title")),
                        F.col("Count").cast("string")).alias("line"),
    )
    s4 = repeated_names.select(
        F.lit(4).alias("section"),
        F.col("position").cast("int").alias("position"),
        F.format_string("First Name: %s, Count: %s", _shown(F.col("First_Name")),
                        F.col("Count").cast("string")).alias("line"),
    )
    return s1.unionByName(s2).unionByName(s3).unionByName(s4).select(
        F.col("section").cast("int").alias("section"), F.col("position").cast("int").alias("position"), "line"
    )


def calendar_date(text: Column) -> Column:
    """The date if the text is YYYY-MM-DD or DD/MM/YYYY and names a real day, else NULL."""
    turned = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(turned.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), turned.try_cast("date"))


def checked_records(lines: DataFrame) -> DataFrame:
    """Staged lines, headers and blank ones left out, with clean columns and the ``reason`` to reject them.

    Outer blanks are removed, then empty text and ``\\N`` are NULL. Sex is in lower case and
    the date of birth a date. ``reason`` is NULL for a good record.
    """
    rows = evaluate_once(parse_quoted(lines.withColumn("_fields", F.size(quoted_fields(strip_trailing_cr(F.col("line"))))),
                                      keep=("file", "line_no", "line", "_fields")))
    def clean(name: str) -> Column:
        text = F.trim(F.col(name))
        return F.when(~text.isin("", "\\N"), text)

    columns = {c: clean(c) for c in STAFF_COLUMNS if c != "Index"}
    columns |= {"Sex": F.lower(columns["Sex"]), "Date_of_birth": calendar_date(columns["Date_of_birth"])}
    reason = F.when(F.col("_fields") != len(STAFF_COLUMNS), F.lit(WRONG_FIELDS)).when(columns["User_Id"].isNull(), F.lit(NO_USER_ID))
    return rows.select("file", "line_no", "line", reason.alias("reason"), *(c.alias(name) for name, c in columns.items()))


def latest_records(records: DataFrame) -> DataFrame:
    """One whole record for each User_Id: that of the last file by name, then of the last line."""
    columns = [c for c in STAFF_COLUMNS if c != "Index"]
    last = records.groupBy(F.col("User_Id").alias("_id")).agg(F.max_by(F.struct(*columns), F.struct("file", "line_no")).alias("_last"))
    return last.select("_last.*")
