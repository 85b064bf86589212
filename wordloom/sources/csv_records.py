"""CSV records held as table rows, one row per text line of a CSV file.

Frequency exports arrive as raw lines (``export_id, line_no, raw``) rather
than as files, so the CSV grammar is applied per row with Java regular
expressions, inside Spark's generated code:

* one trailing CR is removed; blank lines are skipped;
* fields are separated by commas; a field opening with ``"`` runs to its
  closing quote, and ``""`` inside it stands for ``"``;
* an empty unquoted field is null, an empty quoted field is ``''``.

Typed reading applies the declared schema ``word STRING, count INT``: a valid
record has exactly two fields, a non-empty word and a count of 1 to 10 ASCII
digits no larger than 2147483647. Invalid lines go to a quarantine with the
first failing check as reason: ``field_count``, ``empty_word``, ``bad_count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "word,count"
INT_MAX = 2147483647

# The inside of a quoted field; possessive, so long fields need no deep recursion.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# A closed quoted field, or an unquoted field (which never opens with a quote).
_STRICT_FIELD = rf'"{_QUOTED}"|(?:[^,"][^,]*)?'
# A quoted field that may run to the end of the line unclosed, or an unquoted field.
_LOOSE_FIELD = rf'"{_QUOTED}(?:"|\z)|[^,]*'
_TWO_FIELDS = rf"^({_STRICT_FIELD}),({_STRICT_FIELD})\z"


def strip_cr(raw: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_replace(c, r"\r\z", "")


def unquote(field: Column) -> Column:
    """Value of one raw field: quotes removed and ``""`` unescaped; '' -> null."""
    closed = field.rlike(rf'^"{_QUOTED}"\z')
    body = F.when(closed, F.regexp_extract(field, r'(?s)^"(.*)"\z', 1)).otherwise(
        F.regexp_extract(field, r'(?s)^"(.*)\z', 1)
    )
    return (
        F.when(field == "", F.lit(None).cast("string"))
        .when(field.startswith('"'), F.replace(body, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def _lines(exports: DataFrame, raw: str) -> DataFrame:
    return exports.withColumn("_line", strip_cr(raw)).where(F.col("_line") != "")


def untyped_records(
    exports: DataFrame, keys: tuple[str, ...] = ("export_id", "line_no"), raw: str = "raw"
) -> DataFrame:
    """``*keys, _c0, _c1``: the first two fields of every non-blank line, as strings.

    Header lines are records like any other; ``_c1`` is null when a line has
    one field; further fields are dropped; nothing is trimmed.
    """
    line = F.col("_line")
    first = F.regexp_extract(line, rf"^({_LOOSE_FIELD})", 1)
    has_second = line.rlike(rf"^(?:{_LOOSE_FIELD}),")
    second = F.regexp_extract(line, rf"^(?:{_LOOSE_FIELD}),({_LOOSE_FIELD})", 1)
    return _lines(exports, raw).select(
        *keys,
        unquote(first).alias("_c0"),
        F.when(has_second, unquote(second)).alias("_c1"),
    )


def typed_records(
    exports: DataFrame, keys: tuple[str, ...] = ("export_id", "line_no"), raw: str = "raw"
) -> DataFrame:
    """Every data line with its parsed ``word, count`` and a ``reason`` (null if valid).

    Blank lines and a line 1 equal to the header are skipped.
    """
    lines = _lines(exports, raw).where(~((F.col("line_no") == 1) & (F.col("_line") == HEADER)))
    line = F.col("_line")
    two = line.rlike(_TWO_FIELDS)
    word = F.coalesce(unquote(F.regexp_extract(line, _TWO_FIELDS, 1)), F.lit(""))
    count_text = F.coalesce(unquote(F.regexp_extract(line, _TWO_FIELDS, 2)), F.lit(""))
    digits = count_text.rlike(r"^[0-9]{1,10}\z")
    value = F.when(digits, count_text.cast("bigint"))
    reason = (
        F.when(~two, "field_count")
        .when(word == "", "empty_word")
        .when(~digits | (value > INT_MAX), "bad_count")
    )
    return lines.select(
        *keys,
        F.col(raw),
        F.when(two, word).alias("word"),
        F.when(digits & (value <= INT_MAX), value.cast("int")).alias("count"),
        reason.alias("reason"),
    )


def split_valid(records: DataFrame, keys: tuple[str, ...] = ("export_id", "line_no")):
    """(valid ``*keys, word, count``, quarantine ``*keys, raw, reason``)."""
    valid = records.where(F.col("reason").isNull()).select(*keys, "word", "count")
    quarantine = records.where(F.col("reason").isNotNull()).select(*keys, "raw", "reason")
    return valid, quarantine
