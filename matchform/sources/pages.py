"""Parse table rows from saved HTML pages.

A single regex pass reduces a page to text and markers: ``<xtr>``, ``<x/td>`` and so on for table
structure, and ``<x>`` for every other tag, comment, script or style. In HTML, a ``<`` followed by a
letter always opens a tag, so text cannot be mistaken for a marker. Rows and cells are then
extracted from between the markers.

The few entities that browsers emit are decoded natively in Spark. Only pages containing any other
``&`` are passed to a Python UDF, which decodes all entities and re-escapes using the common ones.
"""

import html
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.scaling.groups import repartition_if_small, repartition_by_keys
from matchform.sources.tables import read_whole_files

_MARKUP = r"""(?isx) < (?:
      (?<raw> script | style ) (?= [\s/>] ) .*? (?: </ \k<raw> \s* > | \z )
    | (?: (?<part> /? t (?: d | r | h | able | body | head | foot ) ) (?= [\s/>] ) | /? [a-z] )
      (?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+ >
    | /? [a-z] .*
    | !-- .*? (?: --> | \z )
    | [!?] [^>]*+ (?: > | \z )
)"""
_MARKER = "<x/?[A-Za-z]*+>"
# (start tag, pattern of terminating tags) for each element type.
_BODY = ("tbody", "/?tbody|thead|tfoot|/table")
_ROW = ("tr", "/?tr")
_CELL = ("td", "/?t[dh]")
# The ampersand must be decoded last.
_COMMON_ENTITIES = ("&nbsp;", "&lt;", "&gt;", "&quot;", "&#x27;", "&amp;")


def read_page_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's UTF-8 ``.html`` files into the ``fixture_pages`` schema."""
    return read_whole_files(spark, directory, "*.html").selectExpr(
        "id AS page_id",
        "path AS url",
        "fetched_at",
        "make_valid_utf8(string(content)) AS html",
    )


def parse_html_table_rows(
    pages: DataFrame, keep: Sequence[str] = (), by_page: bool = False
) -> DataFrame:
    """Extract every ``tr`` inside a ``tbody``, numbered per ``page_id`` in document order.

    ``row_text`` holds the row's full text and ``cells`` the text of each ``td``, with whitespace
    preserved. An unclosed row or cell ends where the next begins. Page columns listed in ``keep``
    are passed through. By default, only small inputs are repartitioned before parsing. With
    ``by_page``, pages are always partitioned by id, so a later per-page window needs no shuffle.
    """
    has_uncommon_entity = F.col("html").rlike(
        f"&(?!{'|'.join(entity[1:] for entity in _COMMON_ENTITIES)})"
    )
    normalized_html = F.arrow_udf(_normalize_entities, "string")(
        F.when(has_uncommon_entity, F.col("html"))
    )
    pages = pages.select(
        "page_id", *keep, F.coalesce(normalized_html, "html").alias("html")
    )

    simplified_html = F.regexp_replace("html", _MARKUP, "<x${part}>")
    bodies = F.array_join(_extract_elements(simplified_html, *_BODY), "<x/tr>")
    partitioned = (
        repartition_by_keys(pages, "page_id")
        if by_page
        else repartition_if_small(pages, "page_id")
    )
    rows = partitioned.select(
        "page_id",
        *keep,
        F.posexplode(_extract_elements(bodies, *_ROW)).alias("index", "markup"),
    )
    markup = F.col("markup")
    return rows.select(
        "page_id",
        *keep,
        (F.col("index") + 1).alias("row_no"),
        markup.rlike("<x(?i:th)>").alias("has_th"),
        _extract_text(markup).alias("row_text"),
        F.transform(_extract_elements(markup, *_CELL), _extract_text).alias("cells"),
    )


def _extract_elements(markup: Column, start_tag: str, end_pattern: str) -> Column:
    pattern = f"<x(?i:{start_tag})>((?:[^<]++|<(?!x(?i:{end_pattern})>))*+)"
    return F.regexp_extract_all(markup, F.lit(pattern), 1)


def _extract_text(markup: Column) -> Column:
    decoded = text = F.regexp_replace(markup, _MARKER, "")
    for entity in _COMMON_ENTITIES:
        decoded = F.replace(decoded, F.lit(entity), F.lit(html.unescape(entity)))
    return F.when(markup.contains("&"), decoded).otherwise(text)


def _normalize_entities(pages: pa.Array) -> pa.Array:
    def normalize(page: str) -> str:
        return re.sub(
            r"<?&#?\w*;?", lambda match: html.escape(html.unescape(match[0])), page
        )

    return pa.array(
        [page and normalize(page) for page in pages.to_pylist()], pa.string()
    )
