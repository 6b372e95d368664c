import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from cloakroom.llm.boilerplate import drop_boilerplate, url_host, visible_lines
from tests.llm.helpers import to_multiset, get_final_plan, collect_passthrough_docs


def brute_force(rows: list[tuple], max_share: float, min_pages: int) -> Counter:
    pages = {(site, text) for _, text, site in rows}
    pages_per_site = Counter(site for site, _ in pages)
    pages_per_line = Counter(
        (site, line)
        for site, text in pages
        for line in {x.strip(" \t\r") for x in (text or "").split("\n")}
    )

    def is_kept(site: str | None, line: str) -> bool:
        page_count = pages_per_line[site, line.strip(" \t\r")]
        return (
            not line.strip(" \t\r")
            or page_count < min_pages
            or page_count / pages_per_site[site] <= max_share
        )

    return Counter(
        (id, text and "\n".join(x for x in text.split("\n") if is_kept(site, x)))
        for id, text, site in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20], ids=["shuffled", "broadcast"])
def test_drops_lines_by_per_site_frequency(documents, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(9)
    lines = ["", " ", *(f"line {i}" for i in range(60))]

    def make_page() -> str:
        sampled_lines = rng.choices(
            lines, [1 / rank for rank in range(1, 63)], k=rng.randint(0, 9)
        )
        return "\n".join(
            line + rng.choice(["", "", "\r", " \t"]) for line in sampled_lines
        )

    rows = [
        (i, make_page(), rng.choice(["big"] * 20 + ["small", "", None]))
        for i in range(400)
    ]
    rows += [
        *rows[:20],
        (None, None, None),
        (500, "", "big"),
        (501, "line 0\nown\n" * 100_000, "big"),
    ]
    cleaned_df = drop_boilerplate(documents(rows), max_share=0.1, min_pages=3)
    assert (
        collect_passthrough_docs(cleaned_df)
        == brute_force(rows, 0.1, 3)
        != Counter(row[:2] for row in rows)
    )
    assert "Python" not in get_final_plan(cleaned_df)


def test_keeps_lines_at_threshold_and_counts_duplicate_pages_once(documents):
    texts = ["menu\nhalf\na", "menu\nhalf\nb\nmenu", "menu", *["a copied page"] * 30]
    cleaned_df = drop_boilerplate(
        documents(enumerate(texts)), max_share=0.5, min_pages=2, count_as="score"
    )
    expected = Counter(
        [("half\na", 1), ("half\nb", 2), ("", 1), *[("a copied page", 0)] * 30]
    )
    assert to_multiset(cleaned_df, "text", "score") == expected


@pytest.mark.parametrize("count", [1, 2, 7, 8, 9, 100_000])
def test_removes_all_boilerplate_regardless_of_line_count(documents, count):
    boilerplate = "\n".join(map(str, range(count)))
    cleaned_df = drop_boilerplate(
        documents((i, f"{boilerplate}\npage {i}") for i in range(3)), max_share=0.5
    )
    assert collect_passthrough_docs(cleaned_df) == Counter(
        (i, f"page {i}") for i in range(3)
    )


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            url_host,
            {
                "https://Sub.Example.com.:8080/a?b=//c": "sub.example.com",
                "http://user@example.org#x@y": "example.org",
                "//[::1]:80/": "[::1]",
                "no address": None,
                None: None,
            },
        ),
        (
            visible_lines,
            {
                '<!DOCTYPE html><SCRIPT>a="</p>"</script><p>one <b>two</b></p>': "one two",
                "one<BR/> 1 < 2 &amp;lt;": "one\n1 < 2 &lt;",
                "<li>a</li><!-- <p>hidden --><li>b<style>never closed": "a\nb",
                "<" * 50_000: "<" * 50_000,
                "": "",
                None: None,
            },
        ),
    ],
    ids=["hosts", "lines"],
)
def test_extracts_url_hosts_and_visible_text(frame, function, cases):
    df = frame("given string", [(value,) for value in cases])
    assert dict(df.select("given", function(col("given"))).collect()) == cases
