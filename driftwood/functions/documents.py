"""Column expressions for decoding item documents (JSON text) into typed posts.

A post document is one JSON object with nine known fields. Decoding is strict
about JSON token types, so ``"score": "12"`` or ``"score": 1.5`` is malformed
rather than silently coerced, and a non-string ``by`` is malformed too. Unknown
fields are ignored.

Everything here runs inside the JVM: the text is parsed once with ``from_json``
(numbers and arrays strictly typed, string fields kept as VARIANT so their JSON
type can be read with ``schema_of_variant``). No Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decode statuses, in the order they are tested.
NULL_DOC = "null_doc"
MALFORMED = "malformed"
NO_AUTHOR = "no_author"
OK = "ok"
# Stands for a field when a document is not one JSON object at all.
BAD_JSON = "bad_json"
STATUSES = (OK, NO_AUTHOR, MALFORMED, NULL_DOC)

# The nine fields of a post and their SQL types.
STRING_FIELDS = ("by", "title", "type", "url")
LONG_FIELDS = ("id", "time")
INT_FIELDS = ("descendants", "score")
POST_FIELD_TYPES = {
    "by": "string",
    "descendants": "int",
    "id": "bigint",
    "kids": "array<int>",
    "score": "int",
    "time": "bigint",
    "title": "string",
    "type": "string",
    "url": "string",
}

# JSON white space plus form feed and vertical tab, for the blank/"null" test.
_BLANK_OR_NULL = r"^[ \t\n\r\f\u000B]*(null)?[ \t\n\r\f\u000B]*$"

def is_blank_or_null_text(text: Column) -> Column:
    """True for SQL NULL, empty or white-space text, and the text ``null``."""
    return text.isNull() | text.rlike(_BLANK_OR_NULL)


def starts_as_object(text: Column) -> Column:
    """For text already known to be valid JSON: whether it is an object (first non-blank is ``{``)."""
    return text.rlike(r"^[ \t\n\r]*\{")


def is_one_value(text: Column) -> Column:
    """Whether the text is exactly one JSON value.

    JSON parsers stop after the first value, so ``{"by":"a"} junk`` parses. Put into an
    array before another value, a text that is one value gives an array of two; put into
    an object, it gives an object of one key. A longer text may close the array early, or
    the object, but no text closes both.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


# The post document as read by ``from_json``: numeric and array fields typed, so a
# token of the wrong type ("12", 1.5, an out-of-range int, a non-integer kid) marks
# the record corrupt; string fields as VARIANT, so their JSON type can be checked
# (``from_json`` would otherwise turn a number into its text).
POST_JSON_SCHEMA = (
    "`by` variant, descendants int, id bigint, kids array<int>, score int, time bigint, "
    "title variant, type variant, url variant, _corrupt_record string"
)
# Explicit options also stop Catalyst from pruning fields out of the parse, which
# would hide type errors in fields a query does not read.
POST_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                     "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_post_columns(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``status`` and ``_out_<field>`` for the nine post fields, parsing ``text_col`` once.

    One ``from_json`` pass types the numeric and array fields strictly and flags
    records that are not valid JSON or hold a wrong-typed number; the four string
    fields are checked through their VARIANT type.
    """
    text = F.col(text_col)
    parsed = df.withColumn("_j", F.from_json(text, POST_JSON_SCHEMA, POST_JSON_OPTIONS))
    kinds = parsed.select(
        "*", *[F.schema_of_variant(F.col(f"_j.{n}")).alias(f"_k_{n}") for n in STRING_FIELDS]
    )
    strings_ok = None
    for n in STRING_FIELDS:
        ok = F.col(f"_k_{n}").isNull() | F.col(f"_k_{n}").isin("STRING", "VOID")
        strings_ok = ok if strings_ok is None else strings_ok & ok
    no_author = F.col("_j.by").isNull() | (F.col("_k_by") == "VOID")
    status = (
        F.when(is_blank_or_null_text(text), F.lit(NULL_DOC))
        .when(
            F.col("_j").isNull()
            | F.col("_j._corrupt_record").isNotNull()
            | ~starts_as_object(text)
            | ~is_one_value(text)
            | ~strings_ok,
            F.lit(MALFORMED),
        )
        .when(no_author, F.lit(NO_AUTHOR))
        .otherwise(F.lit(OK))
    )
    with_status = kinds.withColumn("status", status)
    usable = F.col("status").isin(OK, NO_AUTHOR)

    def value(n: str) -> Column:
        if n in STRING_FIELDS:
            typed = F.variant_get(F.col(f"_j.{n}"), "$", "string")
        elif n in LONG_FIELDS or n in INT_FIELDS:
            typed = F.coalesce(F.col(f"_j.{n}"), F.lit(0).cast(POST_FIELD_TYPES[n]))
        else:
            typed = F.col(f"_j.{n}")
        return F.when(usable, typed)

    out = with_status.select("*", *[value(n).alias(f"_out_{n}") for n in POST_FIELD_TYPES])
    return out.drop("_j", *[f"_k_{n}" for n in STRING_FIELDS])


def wrong_field(text: Column) -> Column:
    """What makes a malformed document so: the first field with a wrong type, or ``bad_json``.

    Fields are tried in the order of ``POST_FIELD_TYPES``, each with the type it is decoded
    to, and only until one is found. Meant for the few texts that did not decode.
    """
    def read(name: str, kind: str) -> Column:
        return F.from_json(text, f"`{name}` {kind}, _corrupt_record string", POST_JSON_OPTIONS)

    def is_wrong(name: str) -> Column:
        if name in STRING_FIELDS:
            return ~F.schema_of_variant(read(name, "variant")[name]).isin("STRING", "VOID")
        return read(name, POST_FIELD_TYPES[name])["_corrupt_record"].isNotNull()

    broken = read("by", "variant")["_corrupt_record"].isNotNull() | ~starts_as_object(text) | ~is_one_value(text)
    return F.coalesce(
        F.when(broken, F.lit(BAD_JSON)), *[F.when(is_wrong(n), F.lit(n)) for n in POST_FIELD_TYPES], F.lit(BAD_JSON)
    )


def strip_line_breaks(text: Column) -> Column:
    """Remove every CR and LF, joining a document's lines with no separator."""
    return F.regexp_replace(text, "[\r\n]", "")


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: text after ``://`` up to ``/``, ``?``, ``#``, ``:`` or the end.

    NULL when the URL is NULL or has no ``://``.
    """
    after = url.substr(F.instr(url, "://") + 3, F.length(url))
    host = F.regexp_extract(after, r"^([^/?#:]*)", 1)
    return F.when(url.contains("://"), F.lower(host))
