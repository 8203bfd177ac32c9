"""Link extraction from HTML directory listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_remove,
    col,
    expr,
    lit,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

# HTML entities to decode in links. The ampersand comes last to prevent double decoding.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}

# Possessive quantifiers keep matching linear and avoid stack overflows on long tags.
_TAG_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_NOT_MARKUP = (
    r"<!--.*?(?:-->|\z)",
    rf"<script{_TAG_NAME_END}.*?(?:</script|\z)",
    rf"<style{_TAG_NAME_END}.*?(?:</style|\z)",
)
_ANCHOR = rf"(?i)\A<a{_TAG_NAME_END}"
_HREF_NAME = r"[\s/]*+href(?=[\s/=>])"
_OTHER_ATTRIBUTE = rf"(?!{_HREF_NAME})[\s/]*+[^\s/>][^\s/=>]*+(?:\s*+=\s*+{_VALUE})?+"
_LINK = rf"{_ANCHOR}(?:{_OTHER_ATTRIBUTE})*+{_HREF_NAME}(?:\s*+=\s*+({_VALUE}))?"


def extract_links(pages_df: DataFrame, element: str = "table") -> DataFrame:
    """Return one row per link inside the first ``element`` of each page's ``html``.

    The element extends to its matching end tag, or to the end of a truncated page. Keeps the other
    columns of ``pages_df`` and adds ``link_no`` and ``href``. Requires no shuffle.
    """
    other_cols = [column for column in pages_df.columns if column != "html"]
    inner_tags = _tags_in_first_element(col("_tags"), col("_depth_changes"))
    links = F.filter(inner_tags, lambda tag: tag.rlike(_LINK))
    return (
        pages_df.where("html IS NOT NULL")
        .withColumn("_tags", _tags(col("html"), element))
        .withColumn("_depth_changes", transform("_tags", _depth_change))
        .select(*other_cols, posexplode(links).alias("_position", "_tag"))
        .select(
            *other_cols,
            expr("_position + 1 AS link_no"),
            _extract_href(col("_tag")).alias("href"),
        )
    )


def _tags(html: Column, element: str) -> Column:
    """Extract anchor tags and the start and end tags of ``element``, in document order.

    All other tags are matched too, so that text in their attributes is not mistaken for markup.
    """
    target_pattern = rf"(<(?:a|/?{element}){_TAG_NAME_END}{_ATTRIBUTES}>)"
    pattern = "(?is)" + "|".join(
        [*_NOT_MARKUP, target_pattern, rf"</?[a-z]{_ATTRIBUTES}"]
    )
    return array_remove(regexp_extract_all(html, lit(pattern), 1), "")


def _depth_change(tag: Column) -> Column:
    return when(tag.rlike(_ANCHOR), 0).when(tag.startswith("</"), -1).otherwise(1)


def _tags_in_first_element(tags: Column, depth_changes: Column) -> Column:
    """Return the tags after the first start tag until the nesting depth returns to zero.

    Returns null if there is no start tag.
    """

    def make_state(depth: Column, count: Column) -> Column:
        return struct(depth.alias("depth"), count.alias("tags"))

    def merge(acc: Column, delta: Column) -> Column:
        next_state = make_state(acc["depth"] + delta, acc["tags"] + 1)
        return when(acc["depth"] > 0, next_state).otherwise(acc)

    start = nullifzero(array_position(depth_changes, 1).cast("int")) + 1
    deltas = F.slice(depth_changes, start, size(depth_changes))
    return F.slice(
        tags, start, aggregate(deltas, make_state(lit(1), lit(0)), merge)["tags"]
    )


def _extract_href(anchor: Column) -> Column:
    href = regexp_replace(
        regexp_extract(anchor, _LINK, 1), r"""(?s)\A(["'])(.*)\1\z""", "$2"
    )
    for entity, character in ENTITIES.items():
        href = replace(href, lit(entity), lit(character))
    return href
