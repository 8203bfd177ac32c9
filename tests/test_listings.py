"""Tests for directory page link extraction, checked against the standard library's HTML parser."""

from __future__ import annotations

import pytest

from bugmart.plans.ingest.listings import discover_new_dumps, extract_listing_links
from tests import brute_force
from tests.builders import ARRIVAL_TIME, read_table_rows, write_tables
from tests.comparing import assert_same_rows, collect_sorted


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_links_and_new_dumps_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    archived_names = {
        file["file_name"] for file in read_table_rows(data_dir, "dump_files")
    }
    links, fetch_times = [], {}
    for page in read_table_rows(data_dir, "listing_pages"):
        for link_no, href in enumerate(brute_force.links(page["html"]), start=1):
            links.append((page["page_id"], link_no, href))
            if (
                "tracker" in href
                and href.endswith(".csv")
                and href not in archived_names
            ):
                fetch_times.setdefault((page["url"], href), []).append(
                    page["fetched_at"]
                )

    assert_same_rows(extract_listing_links(spark, data_dir).collect(), links)
    assert_same_rows(
        discover_new_dumps(spark, data_dir).collect(),
        [
            (url, href, url + href, min(times))
            for (url, href), times in fetch_times.items()
        ],
    )


@pytest.mark.parametrize(
    ("html", "element", "expected"),
    [
        (
            "<a href=0><table><a href=1><table></table><a href=2></table><a href=3>",
            "table",
            "1 2",
        ),
        ("</table><table><a href='&amp;lt;'><a href=\"cut", "table", "&lt;"),
        ("<table><a href=1></table><nav><a href=2 href=3></nav>", "nav", "2"),
        ("<table><a " + "x='y' " * 50_000 + "href=last>", "table", "last"),
    ],
    ids=["nested", "cut_off", "other_element", "very_long_tag"],
)
def test_link_extraction_handles_html_edge_cases(
    spark, tmp_path, html, element, expected
):
    data_dir = write_tables(
        tmp_path, listing_pages=[(1, "https://site.example/", ARRIVAL_TIME, html)]
    )
    links = collect_sorted(
        extract_listing_links(spark, data_dir, element), "link_no", "href"
    )
    assert links == list(enumerate(expected.split(), start=1))
