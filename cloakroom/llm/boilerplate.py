"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers. Uses no Python UDFs.

Lines are shuffled as hashes and all counts use map-side partial aggregation, so large sites and very common lines
do not become hot keys. Each page is then joined to its site's list of boilerplate hashes, whose length is bounded
by the site's mean lines per page divided by ``max_share``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cloakroom.operators.skew import skew_join
from cloakroom.schema import column, make_unique_column_name
from cloakroom.sources.scratch import ScratchDir

MAX_SHARE = 0.05
MIN_PAGES = 3

# HTML elements that begin or end a line of text.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 head header hr li "
    "main nav ol option p pre section table td th title tr ul"
).split()
# The most common HTML entities. The ampersand must come last to avoid double decoding.
_ENTITIES = {
    "nbsp": " ",
    "copy": "©",
    "middot": "·",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "#39": "'",
    "amp": "&",
}


def url_host(url: Column) -> Column:
    """Extract the lowercase host of a URL, without user info, port or trailing dot. Return null if there is none."""
    host = regexp_extract(
        url,
        r"\A\s*+(?:[A-Za-z][\w+.-]*+:)?//(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)",
        1,
    )
    return nullif(rtrim(lower(host), lit(".")), lit(""))


def visible_lines(html: Column) -> Column:
    """Extract text from HTML with one line per block element, removing scripts, styles and comments."""
    text = regexp_replace(
        html, r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*+>|\z))", ""
    )
    text = regexp_replace(
        text, rf"(?i)</?(?:{'|'.join(_BLOCK_ELEMENTS)})\b[^<>]*+>", "\n"
    )
    text = regexp_replace(text, r"<[A-Za-z/!?][^<>]*+>", "")
    for name, character in _ENTITIES.items():
        text = replace(text, lit(f"&{name};"), lit(character))
    return array_join(array_remove(transform(split(text, "\n"), _trim_line), ""), "\n")


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    text_col: str = "text",
    *,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines that appear on more than ``max_share`` of a site's pages and on at least ``min_pages`` of them.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank
    lines and lines whose frequency equals ``max_share`` are retained. A line counts once per page, and identical
    pages count once per site, so a heavily duplicated page is left for deduplication instead of being emptied.

    All rows are returned, though their text may become empty. Null and empty texts are unchanged and count as a
    page. Rows with a null site are treated as one site. If ``count_as`` is set, the number of removed lines is
    written to that column.
    """
    key_col, boilerplate_col, lines_col, filtered_col = (
        make_unique_column_name(name, docs)
        for name in ("_site", "_listed", "_lines", "_rest")
    )
    keyed_docs = docs.withColumn(key_col, xxhash64(column(site)))
    boilerplate = _frequent_lines(
        keyed_docs.select(key_col, column(text_col)).toDF("site", "text"),
        max_share,
        min_pages,
    )

    pages = skew_join(
        keyed_docs, boilerplate.toDF(key_col, boilerplate_col), key_col, "left"
    )
    pages = pages.withColumn(
        lines_col, when(col(boilerplate_col).isNotNull(), split(column(text_col), "\n"))
    )
    pages = pages.withColumn(
        filtered_col,
        F.filter(
            lines_col,
            lambda line: ~_sorted_array_contains(_line_key(line), col(boilerplate_col)),
        ),
    )
    updates = {text_col: coalesce(array_join(filtered_col, "\n"), column(text_col))}
    if count_as:
        updates[count_as] = zeroifnull(
            array_size(lines_col) - array_size(filtered_col)
        ).cast("bigint")
    return pages.withColumns(updates).drop(
        key_col, boilerplate_col, lines_col, filtered_col
    )


def _frequent_lines(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Return the sorted boilerplate line hashes for each ``site`` that has any."""
    line_hashes = transform(
        F.filter(split("text", "\n"), lambda line: _trim_line(line) != ""), _line_key
    )
    hashed_pages = pages.select(
        "site", xxhash64("text"), F.hash("text"), array_distinct(line_hashes)
    )
    unique_pages = hashed_pages.toDF("site", "page", "check", "lines").dropDuplicates(
        ["site", "page", "check"]
    )
    with ScratchDir(pages.sparkSession, "line-keys") as scratch:
        unique_pages = scratch.keep(unique_pages.select("site", "lines"))
        page_counts = unique_pages.groupBy("site").agg(count("*").alias("total"))
        line_counts = (
            unique_pages.select("site", explode("lines").alias("line"))
            .groupBy("site", "line")
            .count()
        )
        line_stats = skew_join(
            line_counts.filter(col("count") >= min_pages), page_counts, "site"
        )
        frequent_lines = line_stats.filter(col("count") / col("total") > max_share)
        boilerplate = frequent_lines.groupBy("site").agg(
            sort_array(collect_list("line")).alias("lines")
        )
        return ScratchDir(pages.sparkSession, "boilerplate").keep_for_lookup(
            boilerplate, 48 + 8 * size("lines")
        )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, avoiding quadratic cost on large pages with long boilerplate lists."""
    exponents = sequence(
        ceil(log2(array_size(sorted_array))).cast("int"), lit(0), lit(-1)
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), exponent)
            return when(get(sorted_array, next_index) <= target, next_index).otherwise(
                index
            )

        return get(sorted_array, aggregate(exponents, lit(0), advance)) == target

    return exists(array(value), binary_search)


def _line_key(line: Column) -> Column:
    return xxhash64(_trim_line(line))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))
