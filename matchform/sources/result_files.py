"""Parse downloaded result files with mixed schemas and encodings into one typed match table.

Spark's CSV reader applies one header to all files of a scan, which silently shifts values when only
some files have a ``Referee`` column. Each file is therefore read as bytes, and its columns are
resolved from its own header. All parsing uses native Spark expressions.
"""

import codecs
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.dates import day_first_date
from matchform.scaling.groups import repartition_if_small, repartition_by_keys
from matchform.scaling.joins import join_lookup
from matchform.schemas import (
    CORE_HEADERS,
    COUNT_COLUMNS,
    FILE_LINE,
    MATCH_COLUMNS,
    RESULT_FILE,
)
from matchform.sources.tables import glob_literal, read_whole_files

MAX_WHOLE_FILE_BYTES = 8 << 20
LINES_PER_CHUNK = 1000

_BYTE_ORDER_MARK = codecs.BOM_UTF8.decode()
_IS_UTF8 = "startswith(csv_bytes, X'EFBBBF') <=> true"

# Windows-1252 differs from ISO-8859-1, which Spark can decode, only in these bytes.
_WINDOWS_BYTES = bytes(
    b for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")
)

_QUOTED_FIELD_PATTERN = '"([^"]*+(?:""[^"]*+)*+)"'


def read_result_tree(
    spark: SparkSession,
    root: str,
    season: str = "*",
    divisions: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``<root>/<season>/<division>.csv`` files into the ``result_files`` schema."""
    division_glob = (
        "*" if divisions is None else "{" + ",".join(map(glob_literal, divisions)) + "}"
    )
    return read_whole_files(spark, f"{root}/{season}", f"{division_glob}.csv").select(
        F.col("id").alias("file_id"),
        F.regexp_extract("path", "([^/]+)/[^/]+$", 1).alias("season"),
        F.regexp_extract("path", r"([^/]+)\.csv$", 1).alias("file_div"),
        "fetched_at",
        F.col("content").alias("csv_bytes"),
    )


def read_results(
    spark: SparkSession,
    root: str,
    season: str = "*",
    divisions: Sequence[str] | None = None,
) -> DataFrame:
    """Read matches from the selected files under ``root``. Empty or missing files yield no rows."""
    return parse_result_files(read_result_tree(spark, root, season, divisions))


def read_leagues(
    spark: SparkSession, root: str, leagues: DataFrame, season: str = "*"
) -> DataFrame:
    """Read matches from the files under ``root`` for the divisions in ``leagues``."""
    files = read_result_tree(spark, root, season)
    return parse_result_files(files, chosen=filter_followed_files(files, leagues))


def filter_followed_files(files: DataFrame, leagues: DataFrame) -> DataFrame:
    """Filter files or downloads to those whose ``file_div`` is a division in ``leagues``."""
    return join_lookup(
        files, leagues.selectExpr("div_code AS file_div"), ["file_div"], "left_semi"
    )


def get_latest_downloads(files: DataFrame) -> DataFrame:
    """Return ``fetched_at`` and ``file_id`` of each file's latest download. Reads no content."""
    latest = F.max(F.struct("fetched_at", "file_id")).alias("newest")
    return files.groupBy(*RESULT_FILE).agg(latest).select(*RESULT_FILE, "newest.*")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest download of each file, even if empty, breaking ties by highest id."""
    return files.join(
        get_latest_downloads(files).select("file_id"), "file_id", "left_semi"
    )


def parse_result_files(
    files: DataFrame, positional: bool = False, chosen: DataFrame | None = None
) -> DataFrame:
    """Parse each non-empty line after the header (line 1) into a typed match row.

    Missing columns and empty or unparseable values become null, and text is not trimmed. With
    ``positional``, only the first 23 columns of a file are read, so files with a ``Referee`` column
    lose the away team's red cards.

    ``chosen`` holds one row per ``file_id`` to parse, so any selection needs only one join against
    the file contents. Each file is parsed within a single task, except for files larger than
    ``MAX_WHOLE_FILE_BYTES``, whose lines are repartitioned in chunks. The size check runs eagerly.
    """
    is_oversized = (
        F.coalesce(F.octet_length("csv_bytes"), F.lit(0)) > MAX_WHOLE_FILE_BYTES
    )
    all_within_limit = files.filter(is_oversized).isEmpty()
    files = repartition_if_small(files, "file_id")
    if chosen is not None:
        files = files.join(chosen.select("file_id"), "file_id")
    if all_within_limit:
        lines = _extract_data_lines(files, positional)
    else:
        chunk_id = F.expr(f"index DIV {LINES_PER_CHUNK}")
        chunked_lines = repartition_by_keys(
            _extract_data_lines(files.filter(is_oversized), positional),
            "file_id",
            chunk_id,
        )
        lines = _extract_data_lines(files.filter(~is_oversized), positional).union(
            chunked_lines
        )
    fields = _split_csv_line(F.col("line"), limit=F.expr("array_max(places) + 2"))
    untyped_df = (
        lines.withColumn("line", _restore_windows_characters(F.col("line")))
        .withColumn("core", _select_fields(fields, F.col("places")))
        .selectExpr(
            "file_id",
            "index + 1 AS line_no",
            *RESULT_FILE,
            *[
                f"get(core, {index}) AS {name}"
                for index, name in enumerate(MATCH_COLUMNS)
            ],
        )
    )
    return untyped_df.select(
        *FILE_LINE, *RESULT_FILE, *map(_cast_column, MATCH_COLUMNS)
    )


def describe_result_files(files: DataFrame) -> DataFrame:
    """Profile each download's size, encoding, columns and line count, and flag the latest ones."""
    core_headers_sql = ", ".join(f"'{name}'" for name in CORE_HEADERS)
    file_stats = _with_header(files).selectExpr(
        "file_id",
        *RESULT_FILE,
        "bigint(coalesce(octet_length(csv_bytes), 0)) AS byte_count",
        "if(is_utf8, 'utf-8', 'windows-1252') AS encoding",
        "size(header) AS column_count",
        "array_contains(header, 'Referee') AS has_referee",
        f"array_join(array_except(array({core_headers_sql}), header), ',') AS missing_columns",
        "bigint(size(array_remove(slice(lines, 2, size(lines)), ''))) AS data_lines",
    )
    latest_downloads = get_latest_downloads(files).selectExpr(
        "file_id", "true AS is_newest"
    )
    return file_stats.join(latest_downloads, "file_id", "left").fillna(
        {"is_newest": False}
    )


def strip_header_bom(raw_df: DataFrame) -> DataFrame:
    """Strip a byte-order mark, decoded as UTF-8 or Windows-1252, from the first column name."""
    first_column = raw_df.columns[0]
    misdecoded_bom = codecs.BOM_UTF8.decode("cp1252")
    return raw_df.withColumnRenamed(
        first_column,
        first_column.removeprefix(_BYTE_ORDER_MARK).removeprefix(misdecoded_bom),
    )


def parse_core_columns(raw_df: DataFrame, positional: bool = False) -> DataFrame:
    """Parse typed matches from an already loaded DataFrame of strings with the source headers."""
    raw_df = strip_header_bom(raw_df)
    available_headers = (
        raw_df.columns[: len(CORE_HEADERS)] if positional else raw_df.columns
    )
    untyped_df = raw_df.selectExpr(
        *[
            f"nullif(string({f'`{header}`' if header in available_headers else 'NULL'}), '') AS {name}"
            for header, name in CORE_HEADERS.items()
        ]
    )
    return untyped_df.select(*map(_cast_column, MATCH_COLUMNS))


def union_leagues(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union separately loaded results or tables by column name; missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _extract_data_lines(files: DataFrame, positional: bool) -> DataFrame:
    """Explode files into one row per non-empty data line, with core column indices in ``places``."""
    header_sql = f"slice(header, 1, {len(CORE_HEADERS)})" if positional else "header"
    indices_sql = ", ".join(
        f"int(array_position({header_sql}, '{name}')) - 1" for name in CORE_HEADERS
    )
    indexed_files = _with_header(files).selectExpr(
        "file_id", *RESULT_FILE, "is_utf8", "lines", f"array({indices_sql}) AS places"
    )
    return indexed_files.selectExpr(
        "file_id",
        *RESULT_FILE,
        "is_utf8",
        "places",
        "posexplode_outer(lines) AS (index, line)",
    ).filter("index > 0 AND line <> ''")


def _with_header(files: DataFrame) -> DataFrame:
    """Add ``is_utf8``, the file's ``lines`` and the fields of its ``header``."""
    text = F.expr(
        f"if({_IS_UTF8}, make_valid_utf8(string(substring(csv_bytes, 4))),"
        " decode(coalesce(csv_bytes, X''), 'ISO-8859-1'))"
    )
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    first_line = F.col("lines")[0]
    return files.withColumns({"is_utf8": F.expr(_IS_UTF8), "lines": lines}).withColumn(
        "header",
        F.when(first_line != "", _split_csv_line(first_line)).otherwise(F.array()),
    )


def _restore_windows_characters(line: Column) -> Column:
    restored = F.translate(
        line, _WINDOWS_BYTES.decode("latin-1"), _WINDOWS_BYTES.decode("cp1252")
    )
    return F.when(~F.col("is_utf8") & line.rlike(r"[\x80-\x9f]"), restored).otherwise(
        line
    )


def _split_csv_line(line: Column, limit: Column | int = -1) -> Column:
    """Split a CSV line into fields. Fields from position ``limit`` onward may be left unsplit."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",", limit)
    )


def _select_fields(fields: Column, places: Column) -> Column:
    """Select fields by index, null if empty. The outer ``transform`` splits the line only once."""

    def select_by_index(values: Column) -> Column:
        return F.transform(
            places, lambda index: F.nullif(F.get(values, index), F.lit(""))
        )

    return F.transform(F.array(fields), select_by_index)[0]


def _cast_column(name: str) -> Column:
    if name == "match_date":
        return day_first_date(F.col(name)).alias(name)
    if name in COUNT_COLUMNS:
        is_integer = rf"{name} RLIKE r'^ *[+-]?[0-9]+ *\z'"
        return F.expr(f"if({is_integer}, try_cast({name} AS int), NULL) AS {name}")
    return F.col(name)
