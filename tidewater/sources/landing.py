"""Landed CSV files, stored one physical line per row.

``landing_lines`` holds ``file_name``, ``line_no`` (1-based), ``line`` (the text
without its line feed) and ``landed_at``. A file that lands twice appears with
two ``landed_at`` values. Line 1 of each file is a header; fields are separated
by commas, quote marks are ordinary characters and an empty field is NULL.

All sources are parsed in one pass: each data line is split once and checked
against its own source's column list, types and declared lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.schemas import SOURCES, Field, SourceSpec

MAX_BAD_LINES = 10  # a file with more bad lines than this is refused as a whole

_STEMS = "|".join(s.stem for s in SOURCES)
_SOURCE_PATTERN = rf"^(?:.*/)?({_STEMS})(?:_[^/]*)?\.csv$"
_FILE_DATE_PATTERN = r"(?:^|[^0-9])([0-9]{8})\.csv$"
_INTEGER = r"^-?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def source_of(file_name: Column) -> Column:
    """Source stem of a landed file name (``sales_details``, ``CUST_AZ12``, ...);
    NULL for a file of no known source."""
    stem = F.regexp_extract(file_name, _SOURCE_PATTERN, 1)
    return F.when(stem != "", stem)


def file_date(file_name: Column) -> Column:
    """Business date written as ``yyyyMMdd`` just before ``.csv``; NULL if absent."""
    digits = F.regexp_extract(file_name, _FILE_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def without_cr(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(line, r"\r\z", "")


def pick_landing(lines: DataFrame, which: str = "latest") -> DataFrame:
    """Lines of one landing per file: the ``latest`` or the ``first``.

    The per-file choice is a small aggregate (one row per file) joined back as
    a semi join, so the lines themselves are never grouped.
    """
    agg = F.max("landed_at") if which == "latest" else F.min("landed_at")
    chosen = lines.groupBy("file_name").agg(agg.alias("landed_at"))
    return lines.join(chosen, ["file_name", "landed_at"], "left_semi")


def _field_value(parts: Column, i: int) -> Column:
    raw = F.try_element_at(parts, F.lit(i + 1))
    return F.when(raw != "", raw)


def _type_code(f: Field) -> str:
    """Compact description of a field for the per-line checks: ``int``,
    ``bigint``, ``date`` or ``string:<max length>``."""
    return f"string:{f.max_length}" if f.dtype == "string" else f.dtype


def _bad_type(v: Column, code: Column) -> Column:
    """True when a non-empty field does not parse as its declared type."""
    return (
        F.when(v.isNull(), F.lit(False))
        .when(code == "int", ~(v.rlike(_INTEGER) & v.try_cast("int").isNotNull()))
        .when(code == "bigint", ~(v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()))
        .when(code == "date", ~(v.rlike(_ISO_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()))
        .otherwise(F.lit(False))
    )


def _bad_length(v: Column, code: Column) -> Column:
    """True when a string field is longer than its declared length."""
    limit = F.substring_index(code, ":", -1).try_cast("int")
    return F.coalesce(code.startswith("string:") & (F.length(v) > limit), F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every landed file, split and judged against their source.

    Header lines and empty lines are dropped. Output columns: ``file_name``,
    ``line_no``, ``line`` (as stored), ``landed_at``, ``source``, ``parts``
    (the fields as text) and ``reason`` (``field_count``, ``type``, ``length``,
    ``source`` for a file of no known source, or NULL for a good line).

    Each line is checked against its source's list of field types with
    array functions, so one small expression serves all six sources.
    """
    text = without_cr(F.col("line"))
    staged = lines.select(
        "file_name",
        "line_no",
        "line",
        "landed_at",
        source_of(F.col("file_name")).alias("source"),
        text.alias("_text"),
    ).filter((F.col("line_no") > 1) & (F.col("_text") != ""))
    codes = None
    for spec in SOURCES:
        arr = F.array(*[F.lit(_type_code(f)) for f in spec.fields])
        cond = F.col("source") == spec.stem
        codes = F.when(cond, arr) if codes is None else codes.when(cond, arr)
    values = F.transform(F.split(F.col("_text"), ",", -1), lambda x: F.when(x != "", x))
    judged = staged.withColumns({"parts": F.split(F.col("_text"), ",", -1), "_codes": codes, "_values": values})
    type_bad = F.exists(F.zip_with("_values", "_codes", _bad_type), lambda b: b)
    length_bad = F.exists(F.zip_with("_values", "_codes", _bad_length), lambda b: b)
    reason = (
        F.when(F.col("source").isNull(), F.lit("source"))
        .when(F.size("parts") != F.size("_codes"), F.lit("field_count"))
        .when(type_bad, F.lit("type"))
        .when(length_bad, F.lit("length"))
    )
    return judged.withColumn("reason", reason).select(
        "file_name", "line_no", "line", "landed_at", "source", "parts", "reason"
    )


def typed_rows(parsed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Good lines of one source as typed rows: ``file_name``, ``line_no``,
    ``landed_at`` and the source's columns in declared order and types."""
    good = parsed.filter((F.col("source") == spec.stem) & F.col("reason").isNull())
    cols = []
    for i, f in enumerate(spec.fields):
        v = _field_value(F.col("parts"), i)
        if f.dtype == "date":
            typed = F.try_to_date(v, "yyyy-MM-dd")
        elif f.dtype == "string":
            typed = v
        else:
            typed = v.try_cast(f.spark_type)
        cols.append(typed.alias(f.name))
    return good.select("file_name", "line_no", "landed_at", *cols)


def file_verdicts(parsed: DataFrame, max_bad_lines: int = MAX_BAD_LINES) -> DataFrame:
    """Per landed file (one landing each): data lines, bad lines and whether it
    is refused for having more than ``max_bad_lines`` bad lines."""
    return (
        parsed.groupBy("file_name", "landed_at", "source")
        .agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        )
        .withColumn("refused", F.col("bad_lines") > max_bad_lines)
    )


# Jobs over landing_lines -----------------------------------------------------


def csv_ingest(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """Good data lines of one source's files (latest landing of each file) as
    typed rows with their file name and line number. Files with many bad lines
    are not refused here."""
    parsed = parse_lines(pick_landing(lines.filter(source_of(F.col("file_name")) == spec.stem), "latest"))
    return typed_rows(parsed, spec).drop("landed_at")


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Data lines of all six sources (latest landing of each file) that do not
    fit their source schema, with the reason."""
    parsed = parse_lines(pick_landing(lines, "latest"))
    return parsed.filter(F.col("reason").isNotNull() & F.col("source").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def landing_file_status(lines: DataFrame, max_bad_lines: int = MAX_BAD_LINES) -> DataFrame:
    """One row per landed file: source, deliveries, first landing, data and bad
    line counts of the first landing, and whether a load would refuse it."""
    deliveries = lines.groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
    )
    first = pick_landing(lines, "first")
    counts = (
        parse_lines(first)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        )
    )
    out = deliveries.join(counts, "file_name", "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0))
    bad_lines = F.coalesce(F.col("bad_lines"), F.lit(0))
    return out.select(
        "file_name",
        source_of(F.col("file_name")).alias("source"),
        "deliveries",
        "first_landed_at",
        data_lines.alias("data_lines"),
        bad_lines.alias("bad_lines"),
        F.when(bad_lines > max_bad_lines, F.lit("refused")).otherwise(F.lit("accepted")).alias("status"),
    )


def late_file_report(lines: DataFrame) -> DataFrame:
    """Files whose first arrival is one or more days after the day following the
    business date in their name."""
    per_file = lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))
    dated = per_file.withColumn("file_date", file_date(F.col("file_name"))).filter(
        F.col("file_date").isNotNull()
    )
    late = F.datediff(F.to_date("first_landed_at"), F.date_add("file_date", 1))
    return dated.select("file_name", "file_date", "first_landed_at", late.alias("days_late")).filter(
        F.col("days_late") >= 1
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files that landed more than once, and whether every later delivery holds
    exactly the same (line number, line) pairs as the first.

    The comparison is exact: later lines are joined to the first delivery's
    lines on (file, line number), and a delivery is identical when all of its
    lines match and it has as many lines as the first.
    """
    per_delivery = lines.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min_by("n", "landed_at").alias("first_n"),
    ).filter(F.col("deliveries") >= 2)
    multi = lines.join(per_file.select("file_name", "first_landed_at"), "file_name")
    first_lines = multi.filter(F.col("landed_at") == F.col("first_landed_at")).select(
        "file_name", "line_no", F.col("line").alias("first_line")
    )
    later = multi.filter(F.col("landed_at") != F.col("first_landed_at"))
    matched = (
        later.join(first_lines, ["file_name", "line_no"], "left")
        .groupBy("file_name", "landed_at")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("first_line").isNotNull() & (F.col("line") == F.col("first_line"))).alias("m"),
        )
    )
    verdict = (
        matched.join(per_file.select("file_name", "first_n"), "file_name")
        .groupBy("file_name")
        .agg(F.bool_and((F.col("n") == F.col("m")) & (F.col("n") == F.col("first_n"))).alias("identical"))
    )
    return per_file.join(verdict, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_landed_at",
        "last_landed_at",
        F.coalesce(F.col("identical"), F.lit(True)).alias("identical"),
    )
