"""Links that are not full urls."""

from pyspark.sql import functions as F

from cardstream.llm import url_filter


def test_links_resolve_from_their_page(spark):
    page = "https://www.C.com/a/b/p?q=1#f"
    expected = {
        "//d.net/de/1": "http://d.net/de/1", "/de/1": "http://www.c.com/de/1", "x?y": "http://www.c.com/a/b/x?y",
        "../../de/1": "http://www.c.com/de/1", "./x/..": "http://www.c.com/a/b/", "?z": "http://www.c.com/a/b/p?z",
        "https://e.org/x": "https://e.org/x", "#top": page, "": None,
    }
    rows = spark.createDataFrame([(t, page) for t in expected], "target string, url string")
    found = rows.select("target", url_filter.link_target(F.col("target"), F.col("url")).alias("full")).collect()
    assert {r["target"]: r["full"] for r in found} == expected


def test_relative_links_carry_verdicts(spark):
    link = "<link rel='canonical' href='{}'>"
    rows = [(1, "http://a.net/x", link.format("//c.com/de/1")), (2, "http://c.com", link.format("de/2")), (3, "http://c.com/a/x", link.format("y"))]
    found = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "block", 3: "allow"}
