"""Line-level deduplication by per-site frequency, using only built-in Spark functions.

Menus, footers and notices appear on a large fraction of one site's pages, even if they are rare across the corpus.
Lines are counted and matched by hash; page text is shuffled at most once, to join it with the positions to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from accountlens.llm.frames import unique_column_name
from accountlens.operators.joins import salted_join
from accountlens.workspace import materialize

MAX_RATIO = 0.01
MIN_PAGES = 3

_PADDING = " \t\r"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none. Useful for pages without a site column."""
    return lower(try_parse_url(url, lit("HOST")))


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their host's pages; add ``n_lines`` and ``n_dropped``.

    A line must also appear on at least ``min_pages`` pages, or everything on a small site would count as boilerplate.
    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.

    Every row is kept, even if all its lines are removed. Blank lines are kept. A line is counted once per page, and
    all its occurrences are removed. Duplicate rows count as separate pages. A null or empty text also counts as a page
    and is returned unchanged, with zero lines. Pages with a null host form one site. Ids may be null or duplicated.
    """
    page_col, dropped_col, lines_col = (
        unique_column_name(pages, name) for name in ("_page", "_dropped", "_lines")
    )
    text = col(text_column)
    lines = when(text != "", split(text, "\n")).otherwise(array())
    site = xxhash64(host)
    page_key = struct(
        xxhash64(id_column).alias("id"), xxhash64(site, text).alias("content")
    )

    sites = pages.select(site.alias("site"))
    occurrences = (
        pages.select(
            page_key.alias("page"),
            site.alias("site"),
            _hash_lines(lines).alias("lines"),
        )
        .select("page", "site", posexplode_outer("lines").alias("position", "line"))
        .dropna(subset="line")
    )
    page_lines = pages.select(
        site.alias("site"),
        explode_outer(array_distinct(_hash_lines(lines))).alias("line"),
    )
    boilerplate = materialize(
        _find_frequent_lines(page_lines.dropna(), sites, max_ratio, min_pages)
    )
    drop_positions = (
        salted_join(
            occurrences, boilerplate, ["site", "line"], col("page"), "left_semi"
        )
        .groupBy(col("page").alias(page_col))
        .agg(collect_set("position").alias(dropped_col))
    )

    joined = pages.join(drop_positions, page_key == col(page_col), "left").withColumn(
        lines_col, lines
    )
    keep_positions = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(keep_positions, lambda position: col(lines_col)[position]), "\n"
    )
    output_columns = {
        text_column: when(col(dropped_col).isNull(), text).otherwise(cleaned_text),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(page_col, dropped_col, lines_col)


def _hash_lines(lines: Column) -> Column:
    """Hash each trimmed line, mapping blank lines to null."""
    trimmed = transform(lines, lambda line: btrim(line, lit(_PADDING)))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _find_frequent_lines(
    page_lines: DataFrame, sites: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    counts = (
        page_lines.groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    totals = (
        sites.groupBy("site")
        .agg(count("*").alias("total"))
        .filter(col("total") >= min_pages)
    )
    frequencies = salted_join(counts, totals, ["site"], col("line"), "inner")
    return frequencies.filter(col("pages") / col("total") > max_ratio).select(
        "site", "line"
    )
