"""Schedule CSV input: columns matched by header name, values typed by name.

Two entry points:

* ``parse_schedule_lines`` takes landed files as a table of text lines
  (file_name, line_no, text), where each file may order its columns
  differently. Each file's header line is parsed once and joined to that
  file's data lines, so a file is never gathered into one task; the fields
  of a line are parsed by Spark's own CSV parser (``from_csv``).
* ``read_schedule_csv`` reads CSV files from a folder with Spark's CSV
  reader, for files that share one header.
* ``read_schedule_folder`` reads every CSV file under a folder as text
  lines, each file with its own header, and binds the fields the same way
  as ``parse_schedule_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators.hotkeys import split_join
from ..session import ensure_checkpoint_dir

# RFC 4180 fields: double quotes enclose a field and a doubled quote inside
# is one quote; spaces are kept exactly.
CSV_FIELD_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

INTEGER_COLUMNS = ("season", "week")


def typed_game_value(name: str, text: Column) -> Column:
    """One game column from CSV text: empty means NULL; season and week are
    integers ignoring surrounding spaces, other text giving NULL."""
    value = F.nullif(text, F.lit(""))
    if name in INTEGER_COLUMNS:
        return F.trim(value).try_cast("int")
    return value


def _field_schema(width: int) -> str:
    return ", ".join(f"f{i} STRING" for i in range(width))


def _fields(text: Column, width: int) -> Column:
    parsed = F.from_csv(text, F.lit(_field_schema(width)), CSV_FIELD_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def header_width(lines: DataFrame) -> int:
    """The widest header among the files, in fields; at least the seven game columns."""
    headers = lines.where(F.col("line_no") == 1)
    widest = headers.agg(F.max(F.size(F.split("text", ",", -1))).alias("w")).first()["w"]
    return max(int(widest or 0), len(S.GAME_COLUMNS))


def parse_schedule_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Typed game rows from landed CSV lines, matched by each file's header names.

    Line 1 of a file is its header and empty lines are skipped; columns
    other than the seven game columns are dropped. As many fields are parsed
    per line as the widest header has; only header positions are read.
    One row per data line, repeated lines kept, with file_name and line_no.
    A file holding most of the lines is spread over several join tasks.
    """
    width = header_width(lines)
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", _fields(F.col("text"), width).alias("header")
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "file_name", "line_no", _fields(F.col("text"), width).alias("fields")
    )
    joined = split_join(data, headers, ["file_name"], tasks=tasks)
    return _bind_game_columns(joined).select(
        *S.GAME_COLUMNS, "file_name", F.col("line_no").cast("int").alias("line_no")
    )


def _bind_game_columns(joined: DataFrame) -> DataFrame:
    """The seven typed game columns from ``fields`` by the position of each name in ``header``."""
    columns = []
    for name in S.GAME_COLUMNS:
        pos = F.array_position("header", name).cast("int")
        raw = F.when(pos > 0, F.try_element_at("fields", pos))
        columns.append(typed_game_value(name, raw).cast(S.GAME[name].dataType).alias(name))
    return joined.select("*", *columns)


def read_schedule_folder(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """Games from every CSV file under ``path``, each file matched by its own header names.

    Files are read as text lines, split across tasks as any text file is.
    A file's header is its first line: the lowest row id among the lines of
    the file's first block, since a block's lines are read in order. One scan
    gives the ids, kept by a checkpoint, so a header is known by its id. The
    header of each file is then joined to the file's other lines; a file
    with most of the lines is spread over several join tasks. Empty lines
    are skipped, repeated lines kept; ``file_name`` is the path of the file.
    Records must not span lines (no line breaks inside quoted fields).
    """
    ensure_checkpoint_dir(spark)
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("text"),
        )
        .checkpoint()
    )
    first = (
        lines.where(F.col("block_start") == 0)
        .groupBy("file_name")
        .agg(F.min(F.struct("line_id", "text")).alias("first"))
        .select("file_name", F.col("first.line_id").alias("header_id"), F.col("first.text").alias("header_text"))
    )
    widest = first.agg(F.max(F.size(F.split("header_text", ",", -1))).alias("w")).first()["w"]
    width = max(int(widest or 0), len(S.GAME_COLUMNS))
    body = lines.where(F.col("text") != "").select("file_name", "line_id", "text")
    joined = split_join(body, first, ["file_name"], tasks=tasks).where(
        F.col("line_id") != F.col("header_id")
    )
    parsed = joined.select(
        "file_name",
        _fields(F.col("text"), width).alias("fields"),
        _fields(F.col("header_text"), width).alias("header"),
    )
    return _bind_game_columns(parsed).select(*S.GAME_COLUMNS, "file_name")


def read_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """Games from headed CSV files sharing one header, matched by name.

    Every field is read as text and typed by name afterwards, so a header in
    any column order binds correctly and extra columns are dropped.
    """
    raw = spark.read.options(**CSV_FIELD_OPTIONS).option("header", "true").option(
        "inferSchema", "false"
    ).csv(path)
    missing = [c for c in S.GAME_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"schedule CSV at {path} lacks columns {missing}")
    return raw.select(
        *[typed_game_value(c, F.col(f"`{c}`")).cast(S.GAME[c].dataType).alias(c) for c in S.GAME_COLUMNS]
    )
