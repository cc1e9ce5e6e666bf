"""Typed reading of the raw JSON Lines feed, with a quarantine for lines that do not fit.

The input is a DataFrame of feed lines: ``file_name``, ``line_no`` and ``line`` (the text of one
line). A line, with surrounding blanks removed, is

- *empty* if nothing is left;
- *malformed* if it is not one complete JSON object (trailing content included);
- *type*-rejected if a present, non-null ledger field does not fit its declared type:
  ``block_number`` and ``timestamp`` must be JSON integers within 64 bits,
  ``transaction_value`` a JSON integer of at most 32 digits (``100.0`` is none), and the six id
  fields strings or bare numbers (not objects, arrays or booleans);
- *good* otherwise. Missing fields become NULL and extra fields are ignored.

JSON readers rewrite numbers (``1.50`` becomes ``1.5``), so bare numbers are put in quotation
marks first; ``from_json`` then returns every value's text as it was written. ``try_parse_json`` on
the original line gives each field's JSON type. Both are Spark's built-in functions; no Python runs
per line. Jobs that need both good and bad lines store the classified lines once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from washlens.sources.ledger import FEED_SCHEMA, new_run_id

ID_FIELDS = ["event_id", "transaction_hash", "nft_address", "token_id", "from_address", "to_address"]
INTEGER_FIELDS = ["block_number", "timestamp"]
PRICE_FIELD = "transaction_value"
PRICE_DIGITS = 32

_INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_TEXT_SCHEMA = StructType([StructField(f, StringType()) for f in FEED_SCHEMA.fieldNames()])
# From the end of the last match: whatever is no number, strings included, and then one number.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _json_type(field: str) -> Column:
    # Type name of the field's JSON value: NULL when missing, VOID for a JSON null.
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}'))")


def _fits(field: str) -> Column:
    t = _json_type(field)
    absent = t.isNull() | (t == F.lit("VOID"))
    if field in INTEGER_FIELDS:
        ok = t.isin(*_INT_TYPES)
    elif field == PRICE_FIELD:
        number = t.isin(*_INT_TYPES) | t.startswith("DECIMAL")
        ok = number & F.col(f"_p.{field}").rlike(f"^-?[0-9]{{1,{PRICE_DIGITS}}}$")
    else:
        ok = ~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == F.lit("BOOLEAN")))
    return absent | ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each feed line with ``status`` (good, empty, malformed or type) and the parsed fields."""
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    df = lines.select("file_name", F.col("line_no").cast(LongType()).alias("line_no"), "line", trimmed.alias("_t"))
    df = df.withColumn("_v", F.try_parse_json(F.col("_t")))
    df = df.withColumn("_p", F.from_json(F.regexp_replace("_t", _BARE_NUMBER, '$1"$2"'), _TEXT_SCHEMA))
    # The JSON parser stops after the first value, so "{..} {..}" would parse as its first
    # object; wrapped in brackets it is an invalid array, and "{..},{..}" an array of two.
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("_t"), F.lit("]"))) == F.lit(1)
    is_object = (
        F.col("_v").isNotNull() & F.col("_t").startswith("{") & F.col("_t").endswith("}") & F.coalesce(one_value, F.lit(False))
    )
    all_fit = None
    for f in FEED_SCHEMA.fieldNames():
        all_fit = _fits(f) if all_fit is None else all_fit & _fits(f)
    status = (
        F.when(F.col("_t") == F.lit(""), F.lit("empty"))
        .when(~is_object, F.lit("malformed"))
        .when(~all_fit, F.lit("type"))
        .otherwise(F.lit("good"))
    )
    # Status and fields leave through a one-row generator: a filter on the status (as in
    # ``ingest_lines``) then stays above it instead of being pushed down and inlined, which would
    # re-parse the line once per reference in the status expression.
    parsed = F.struct(status.alias("status"), *[F.col(f"_p.{f.name}").try_cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])
    return df.select("file_name", "line_no", "line", F.inline(F.array(parsed)))


def good_lines(classified: DataFrame) -> DataFrame:
    """Good lines as typed ledger rows: ``file_name, line_no`` and the nine ledger fields."""
    return classified.where(F.col("status") == "good").select("file_name", "line_no", *FEED_SCHEMA.fieldNames())


def bad_lines(classified: DataFrame) -> DataFrame:
    """Rejected (non-empty) lines with their original text and a reason: malformed or type."""
    return classified.where(F.col("status").isin("malformed", "type")).select(
        "file_name", "line_no", "line", F.col("status").cast(StringType()).alias("reason")
    )


def ingest_lines(lines: DataFrame) -> DataFrame:
    """The typed ledger rows of a raw feed."""
    return good_lines(classify_lines(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """The lines of a raw feed that the typed read rejects."""
    return bad_lines(classify_lines(lines))


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per feed file: lines, good, bad and empty lines, and the largest line number."""
    c = classify_lines(lines)
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).cast(LongType()).alias("lines"),
        F.count_if(F.col("status") == "good").cast(LongType()).alias("good_lines"),
        F.count_if(F.col("status").isin("malformed", "type")).cast(LongType()).alias("bad_lines"),
        F.count_if(F.col("status") == "empty").cast(LongType()).alias("empty_lines"),
        F.max("line_no").cast(LongType()).alias("max_line_no"),
    )


def infer_lines(lines: DataFrame, work_dir: str) -> DataFrame:
    """Read the feed letting Spark's JSON reader infer each field's type.

    The lines are written back as JSON Lines text in a new folder under ``work_dir`` (blanks and
    all) and read with schema inference, which is how a folder of delivered files is read
    without a declared schema. Inference is lossy: a bare 78-digit token number becomes a double, and a line that
    does not parse lands in ``_corrupt_record`` with NULL fields. Use ``ingest_lines`` for exact
    values.
    """
    path = f"{work_dir.rstrip('/')}/lines-{new_run_id()}"
    lines.select("line").write.mode("errorifexists").text(path)
    spark = lines.sparkSession
    return spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").json(path)
