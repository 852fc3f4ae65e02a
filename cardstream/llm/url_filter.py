"""Allow and block rules for web pages, carried over to all addresses of the same page.

A rule holds for a host with its subdomains and for paths that start like its own; the longest rule
that fits wins. A page that no rule fits may still be an alias of one that a rule decides: pages
name their canonical address or redirect to another. The addresses that such links connect form a
class. A class with an allowed address is allowed; otherwise, one with a blocked address is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.components import components

#: Verdict, host and start of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CANONICAL = r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*&?"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case, or nothing."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment, or nothing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """One name for urls that differ only in scheme, ``www.``, tracking, fragment or a last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    place = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), r"/+$", ""))
    return F.when(host_of(url) != "", F.concat(place, F.regexp_replace(query, r"[?&]$", "")))


def link_target(target: Column, url: Column) -> Column:
    """The full url that a link on the page ``url`` leads to, or nothing if the link is empty."""
    site, path = F.concat(F.lit("http://"), host_of(url)), path_of(url)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)", 1))
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .when(target.startswith("#"), url)
        .when(target != "", F.concat(site, folder, target))
    )
    # Steps of one dot stay in a folder, and steps of two dots leave it.
    steps = F.split(F.regexp_replace(path_of(full), r"(/\.\.?)$", "$1/"), "/")
    taken = F.aggregate(
        F.slice(steps, 2, F.size(steps)),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    begin, end = (F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)[^?#]*(.*)$", k) for k in (1, 2))
    dotted = path_of(full).rlike(r"/\.\.?(/|$)")
    return F.when(dotted, F.concat(begin, F.lit("/"), F.array_join(taken, "/"), end)).otherwise(full)


def _decide(host: Column, path: Column, rules: tuple) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, of_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(start)
        rule = F.when(fits, of_host + start).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def judge_pages(pages: DataFrame, url: str = "url", html: str = "html", rules: tuple = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    ``rule`` is null where no rule fits; then the page's aliases decide, and without a decision
    among them the page is allowed. Urls that are null or have no ``://`` have no host and no
    aliases. Repeated urls are judged alike. Columns of these names are replaced; ``html`` may be
    null.
    """
    judged = pages.withColumns({"_host": host_of(F.col(url)), "_path": path_of(F.col(url)), "_address": address_of(F.col(url))})
    rule, ruled = _decide(F.col("_host"), F.col("_path"), rules)
    judged = judged.withColumns({"_rule": rule, "_ruled": ruled})

    targets = F.array(*(F.regexp_extract(html, p, 1) for p in (_CANONICAL, _REFRESH)))
    links = judged.where(F.lower(html).rlike("canonical|refresh")).select("_address", F.col(url).alias("url"), F.explode(targets).alias("target"))
    links = links.withColumn("target", link_target(F.col("target"), F.col("url")))
    links = links.select("_address", "target", address_of(F.col("target")).alias("other"))
    classes = components(links, "_address", "other").toDF("_address", "_class")

    target = F.col("target")
    named = links.select(F.col("other").alias("_address"), _decide(host_of(target), path_of(target), rules)[1].alias("_ruled"))
    decided = judged.select("_address", "_ruled").union(named).where("_address is not null and _ruled is not null")
    decided = decided.distinct().join(classes, "_address", "left")
    decided = decided.groupBy(F.coalesce("_class", "_address").alias("_class")).agg(F.min("_ruled").alias("_shared"))

    found = judged.join(classes, "_address", "left").withColumn("_class", F.coalesce("_class", "_address"))
    found = found.join(decided, "_class", "left")
    verdict = F.coalesce("_ruled", "_shared", F.lit("allow"))
    made = {"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule"), "verdict": verdict}
    return found.withColumns(made).drop("_host", "_path", "_rule", "_ruled", "_shared", "_class", "_address")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return judge_pages(pages).select("page_id", "host", "path", "rule", "verdict")
