"""URL allow and block rules whose block decisions follow redirects and canonical links.

Pages that redirect to each other, or name one canonical address, are the same page.
Connected components over these links carry a block from any address of a page to
all its others. An explicit allow goes first, both on the page and among its aliases.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.components import connected_components
from starling.llm.staging import read_table, stage


class Rule(NamedTuple):
    """Fits `host` and its subdomains where the path starts with `path`."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

CANONICAL_TAG = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_TAG = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, F.lit("://"))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the path, A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host up to a query or fragment; empty without `://`."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """The page that a URL asks for: host, path and query. The scheme and the fragment don't matter,
    and a host alone asks for its path /."""
    host, rest = host_of(url), F.regexp_extract(_after_scheme(url), "^[^/?#]*([^#]*)", 1)
    return F.concat(host, F.when((host == "") | rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null where none does."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))]
    return F.coalesce(*fitting)


def without_dots(path: Column) -> Column:
    """The path from the host on, with its `.` and `..` segments carried out."""
    segments = F.split(F.regexp_replace(F.regexp_replace(path, r"((?:^|/)\.\.?)$", "$1/"), "^/", ""), "/")
    kept = F.aggregate(segments, F.array().cast("array<string>"), lambda done, segment: F.when(
        segment == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(segment == ".", done).otherwise(F.concat(done, F.array(segment))))
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def complete_link(url: Column, href: Column) -> Column:
    """The full URL of a link on the page `url`; null for schemes without a host, such as `mailto:`."""
    path, query = (F.regexp_extract(href, "^([^?#]*)(.*)", i) for i in (1, 2))
    site, folder = F.concat(F.lit("http://"), host_of(url)), F.regexp_replace(path_of(url), "[^/]*$", "")
    return F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), href) \
        .when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None)) \
        .when(href.startswith("//"), F.concat(F.lit("http:"), href)) \
        .when(href.startswith("#"), url) \
        .when(href.startswith("?"), F.concat(site, path_of(url), href)) \
        .when(href.startswith("/"), F.concat(site, without_dots(path), query)) \
        .otherwise(F.concat(site, without_dots(F.concat(folder, path)), query))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of canonical links and refresh redirects in the pages' HTML, completed from the page's own URL."""
    tags = F.array(*[F.regexp_extract(F.coalesce("html", F.lit("")), tag, 1) for tag in (CANONICAL_TAG, REFRESH_TAG)])
    found = pages.select("url", F.explode(tags).alias("href")).filter("href <> ''")
    return found.select("url", complete_link(F.col("url"), F.col("href")).alias("target")).filter("url is not null and target is not null")


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page: (page_id, host, path, rule, verdict, alias_verdict).

    `pages` has page_id, url and html; `redirects`, if given, has more (url, target)
    pairs, for example from a crawl log. A page takes its own longest rule. Without
    one, it is allowed if a rule allows one of its aliases, else blocked if a rule
    blocks one, else allowed. A null URL, or one without `://`, has no host, fits no rule
    and is allowed. Rows that repeat are judged alike; an empty table gives no rows.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    # URLs without an address are not one page.
    links = stage(links.filter((address_of(F.col("url")) != "") & (address_of(F.col("target")) != "")), "links")
    edges = links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b"))
    parts = connected_components(edges)
    own = matching_rule(host_of(F.col("u")), path_of(F.col("u")), rules)["verdict"]
    known = (links.select(F.explode(F.array("url", "target")).alias("u"))
             .select(address_of(F.col("u")).alias("node"), own.alias("own")).distinct())
    decided = (parts.join(known, "node").groupBy("component")
               .agg(F.min("own").alias("alias_verdict")))  # "allow" sorts before "block"
    aliases = parts.join(decided, "component").filter("alias_verdict is not null").select("node", "alias_verdict")
    judged = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        address_of(F.col("url")).alias("node")).fillna("", ["host", "path"])
    judged = judged.withColumn("_own", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, "node", "left").select(
        "page_id", "host", "path", F.col("_own.rule").alias("rule"),
        F.coalesce("_own.verdict", "alias_verdict", F.lit("allow")).alias("verdict"), "alias_verdict")


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
