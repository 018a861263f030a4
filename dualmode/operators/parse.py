"""Line-level operators: split, pick, cast, classify and type record lines.

All take a DataFrame with a raw ``line`` column (plus any id columns, which
are carried through) and add columns made of built-in expressions, so a plan
of them stays one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualmode.functions.lines import (
    field_at,
    line_reason,
    parse_value,
    clean_event_time_text,
    parse_clean_event_time,
    split_line,
)


class InvalidLineError(ValueError):
    """Raised by strict runs when a line does not follow the record grammar."""


def split_fields(lines: DataFrame, id_cols: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """One row per comma-separated field: ``*id_cols, pos, field``."""
    ids = id_cols if id_cols is not None else ["line_id"]
    return lines.select(*ids, F.posexplode(split_line(line_col)).alias("pos", "field"))


def select_fields(
    lines: DataFrame, id_cols: list[str] | None = None, line_col: str = "line", strict: bool = False
) -> DataFrame:
    """Key text (field 1) and value text (field 2) of each line, by position.

    Fields past position 2 are ignored. A line with fewer than three fields
    gets ``has_fields`` false and null texts, or fails the job when
    ``strict``.
    """
    ids = id_cols if id_cols is not None else ["line_id"]
    fields = split_line(line_col)
    has = F.size(fields) >= 3
    if strict:
        has = F.when(
            has, F.lit(True)
        ).otherwise(F.raise_error(F.concat(F.lit("line has fewer than 3 fields: "), F.col(line_col))))
    return lines.select(
        *ids,
        F.when(has, field_at(fields, 1)).alias("key_text"),
        F.when(has, field_at(fields, 2)).alias("val_text"),
        has.alias("has_fields"),
    )


def computed_once(df: DataFrame, name: str, expr: F.Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    The value is produced by exploding a one-element array. Catalyst never
    pushes a filter below a generated column, nor inlines it into the
    projections above, so a costly parse used by several later filters and
    columns is not repeated inside each of them.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _with_value(lines: DataFrame, line_col: str) -> DataFrame:
    """Add ``_f`` (the fields) and ``_v`` (the parsed value), each computed once."""
    step = computed_once(lines, "_f", split_line(line_col))
    return computed_once(step, "_v", parse_value(field_at("_f", 2)))


def cast_int(lines: DataFrame, id_cols: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """The value field of each line with at least three fields as a 64-bit integer.

    ``ok`` tells whether the integer grammar accepted the text; ``val`` is
    null when it did not.
    """
    ids = id_cols if id_cols is not None else ["line_id"]
    step = _with_value(lines, line_col)
    return step.where(F.size("_f") >= 3).select(*ids, F.col("_v").alias("val"), F.col("_v").isNotNull().alias("ok"))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null when valid), ``valid``, and for valid lines ``key`` and ``val``.

    ``reason`` is the first of ``empty``, ``short`` (fewer than three
    fields) and ``bad_value`` that applies. ``key`` is field 1 exactly as
    written.
    """
    step = _with_value(lines, line_col)
    step = step.withColumn("reason", line_reason(line_col, "_f", "_v"))
    ok = F.col("reason").isNull()
    return step.withColumns(
        {
            "valid": ok,
            "key": F.when(ok, field_at("_f", 1)),
            "val": F.when(ok, F.col("_v")),
        }
    ).drop("_f", "_v")


def valid_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the valid lines, with ``key`` and ``val``."""
    return classify_lines(lines, line_col).where("valid").drop("reason", "valid")


def with_event_time(records: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ts_text`` (field 0 as written) and ``ts`` (its UTC instant, or null)."""
    with_text = records.withColumn("ts_text", F.substring_index(F.col(line_col), ",", 1))
    cleaned = computed_once(with_text, "_tsc", clean_event_time_text("ts_text"))
    return computed_once(cleaned, "ts", parse_clean_event_time("_tsc")).drop("_tsc")


def parse_lines_typed(lines: DataFrame, id_cols: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Each valid line as a typed record: ``*id_cols, ts, ts_text, key, val``."""
    ids = id_cols if id_cols is not None else ["line_id"]
    recs = with_event_time(valid_records(lines, line_col), line_col)
    return recs.select(*ids, "ts", "ts_text", "key", "val")


def fail_on_invalid(classified: DataFrame, describe: list[str]) -> DataFrame:
    """Make any evaluation of ``classified`` fail on its first invalid line.

    The error names the line through the ``describe`` columns and its
    reason. The check rides along in the same pass as the work it guards.
    """
    parts = []
    for c in describe:
        parts += [F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null")), F.lit(" ")]
    message = F.concat(F.lit("invalid line: "), *parts, F.lit("reason="), F.col("reason"))
    guard = F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message))
    return classified.where(guard)
