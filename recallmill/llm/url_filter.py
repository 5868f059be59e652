"""Allow or block pages using URL rules, and propagate blocks to URL aliases.

Redirects and canonical links indicate that two URLs refer to the same page. All URLs in a
connected component of these links are aliases, regardless of chain length or link direction.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallmill.operators.components import component_roots
from recallmill.operators.joins import lookup_join
from recallmill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip them; the group captures a link or meta tag.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_IS_CANONICAL = r"""(?is)^link.*\srel\s*=\s*["']?canonical\b"""
_IS_REFRESH = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_URL = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a ``host, path, verdict`` DataFrame from a small collection of rules."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as ``url, target`` rows."""
    tag = F.col("tag")
    href = F.when(tag.rlike(_IS_CANONICAL), F.regexp_extract(tag, _HREF, 1)).when(
        tag.rlike(_IS_REFRESH), F.regexp_extract(tag, _REFRESH_URL, 1)
    )
    return (
        pages.select(
            "url", F.explode(F.regexp_extract_all("html", F.lit(_TAGS))).alias("tag")
        )
        .select("url", F.replace(href, F.lit("&amp;"), F.lit("&")).alias("href"))
        .where(F.col("href") != "")
        .select("url", _resolve_url(F.col("url"), F.col("href")).alias("target"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict, blocked_alias`` for every page.

    A rule (``host, path, verdict``) matches URLs on its host and all subdomains by path prefix.
    The longest matching rule applies, and allow takes precedence on ties. A page with no matching
    rule is blocked if a rule blocks any of its aliases, crawled or not, and ``blocked_alias`` is
    the first such alias in sort order; otherwise it is allowed. An explicitly allowed page is never
    blocked. Aliases come from the pages' ``html`` and the crawler's ``redirects``
    (``url, target``).

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Null HTML and
    rules or redirects containing a null are ignored. Long pages are not truncated. Duplicate pages
    and null IDs are preserved, other columns are ignored, and empty input returns no rows.
    """
    rules = rules.select(
        _lower_case(F.col("host")).alias("host"), "path", "verdict"
    ).dropna()
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    url = F.col("url")
    pages_with_rule = _with_rule(pages.select("page_id", url), url, rules).withColumn(
        "node", _normalize_url(url)
    )
    aliases = _blocked_aliases(
        links.select(_normalize_url(url), _normalize_url(F.col("target"))), rules
    )
    blocked_alias = F.when(
        F.col("rule").isNull(), F.substr("blocked_alias", F.lit(len("://") + 1))
    )
    verdict = F.coalesce(
        "verdict", F.when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
    )
    return lookup_join(pages_with_rule, aliases, ["node"]).select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _lower_case(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into lowercase host, path and query, with empty strings for missing parts."""
    text = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(text, _URL_PARTS, group) for group in (1, 2, 3)
    )
    return _lower_case(host), path, query


def _normalize_url(url: Column) -> Column:
    """Return the URL from ``://`` onward without its fragment, or null if it has no host."""
    host, path, query = _parse_url(url)
    normalized_path = F.when(path == "", "/").otherwise(path)
    return F.when(host != "", F.concat(F.lit("://"), host, normalized_path, query))


def _resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` to an absolute URL, which may omit the scheme."""
    host, base_path, _ = _parse_url(base_url)
    href_path = F.regexp_extract(href, r"^[^?#]*", 0)
    base_dir = F.concat(F.regexp_extract(base_path, r"(?s)^(.*)/", 1), F.lit("/"))
    merged_path = (
        F.when(href_path == "", base_path)
        .when(href_path.startswith("/"), href_path)
        .otherwise(F.concat(base_dir, href_path))
    )
    suffix = F.substr(href, F.length(href_path) + 1)
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(F.lit(":"), href))
        .when(href.startswith("#"), base_url)
        .otherwise(
            F.concat(F.lit("://"), host, _remove_dot_segments(merged_path), suffix)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_extract(acc, r"(?s)^(.*)/", 1))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    padded_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    return F.aggregate(
        F.regexp_extract_all(padded_path, F.lit("(/[^/]*)")), F.lit(""), apply_segment
    )


def _with_rule(df: DataFrame, url: Column, rules: DataFrame) -> DataFrame:
    """Add the URL's ``host`` and ``path``, and its best-matching ``rule`` and ``verdict``, if any."""
    host, path, _ = _parse_url(url)
    parsed = df.withColumns({"host": host, "path": path})
    label_count = F.size(F.split("host", r"\."))
    max_depth = rules.agg(F.max(label_count)).first()[0] or 1
    depth = F.explode(F.sequence(F.lit(1), F.least(label_count, F.lit(max_depth))))
    domains = parsed.select("host", "path", depth.alias("depth")).withColumn(
        "domain", F.expr("substring_index(host, '.', -depth)")
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = materialize(
        lookup_join(
            domains, rules.toDF("domain", "prefix", "verdict"), ["domain"], "inner"
        )
        .where(F.col("path").startswith(F.col("prefix")))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return lookup_join(parsed, best_matches, ["host", "path"])


def _blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``node, blocked_alias`` for each URL whose component contains a blocked URL."""
    roots = component_roots(materialize(links.toDF("one", "other")).dropna())
    members = roots.union(roots.select("root").distinct().select("root", "root"))
    blocked_components = materialize(
        _with_rule(members, F.col("node"), rules)
        .where(F.col("verdict") == BLOCK)
        .groupBy("root")
        .agg(F.min("node").alias("blocked_alias"))
    )
    return materialize(
        lookup_join(members, blocked_components, ["root"], "inner").drop("root")
    )
