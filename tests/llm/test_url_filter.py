import random
from urllib.parse import urljoin

import pyarrow as pa

from recallmill.llm import queries
from recallmill.llm.tables import read_corpus_table
from recallmill.llm.url_filter import extract_alias_links, apply_url_rules, rule_table
from tests.compare import rows
from tests.llm.corpus import table

# All URLs and pages in this module are synthetic.


def make_pages_df(spark, pages):
    conflicting_columns = dict.fromkeys(["host", "node", "verdict"], pa.string())
    padded_rows = [(*page, *conflicting_columns) for page in pages]
    return table(
        spark,
        padded_rows,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        **conflicting_columns,
    )


def match_rule_naively(host, path):
    matches = [
        (len(domain + prefix), domain + prefix, verdict)
        for domain, prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches, default=(0, None, "allow"))[1:]


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    expected_parts = {
        "https://WWW.Example.COM/en/a?b#c": ("www.example.com", "/en/a"),
        "http://m.example.com/en/": ("m.example.com", "/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/"),
        "http://example.com/EN/": ("example.com", "/EN/"),
        "http://example.com?to=http://a.net/es/": ("example.com", ""),
        "http://a.net:80/es/": ("a.net:80", "/es/"),
        "://É.NET/fr/\n#/es/": ("É.net", "/fr/\n"),
        f"http://{long_host}/es/": (long_host, "/es/"),
        "example.com/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    pages_df = make_pages_df(spark, [(None, url, None) for url in expected_parts] * 2)
    results = apply_url_rules(pages_df, rule_table(spark, queries.URL_RULES)).collect()
    assert len(results) == 2 * len(expected_parts)
    for page in results:
        assert (page.host, page.path) == expected_parts[page.url]
        assert (page.rule, page.verdict) == match_rule_naively(
            *expected_parts[page.url]
        )


def test_link_resolution_matches_urljoin(spark):
    base_url = "http://a.org/x/y/z.html?q=1"
    hrefs = ["/r", "r", "../r", "./", "..", "../../../r/./s", "?p=2"]
    hrefs += ["//b.org/r", "http://c.org/"]
    tags = [f"<LINK href='{href}' REL=canonical>" for href in hrefs]
    tags.append('<meta content="0; URL=/moved?a=1&amp;b=2" http-equiv="refresh">')
    ignored_html = (
        '<link rel="icon" href="/no"><!-- {0} --><script>"{0}"</script>'.format(tags[0])
    )
    links_df = extract_alias_links(
        make_pages_df(
            spark, [(1, base_url, "x" * 500_000 + ignored_html + "".join(tags))]
        )
    )
    expected = [urljoin(base_url, href) for href in [*hrefs, "/moved?a=1&b=2"]]
    assert [
        "http" + row.target.removeprefix("http") for row in links_df.collect()
    ] == expected


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, as_if_large):
    chain = [
        f"http://hop{number}.org/" for number in random.Random(9).sample(range(99), 20)
    ]
    redirects = [
        *zip(chain, chain[1:]),
        (chain[-1], "https://bad.org"),
        (None, chain[0]),
    ]
    redirects += [
        ("http://clean.org/", None),
        ("http://clean.org/", "http://tidy.org/"),
    ]
    pages = [
        (1, chain[0] + "#top", None),
        (2, "http://mirror.org/a", f'<link rel="canonical" href="{chain[5]}">'),
        (
            3,
            "http://good.org/a",
            '<meta http-equiv="refresh" content="0;url=//bad.org/">',
        ),
        (4, "http://clean.org/", ""),
        (5, None, '<link rel="canonical" href="http://bad.org/">'),
    ]
    rules = [
        ("BAD.org", "/", "block"),
        ("good.org", "/", "block"),
        ("good.org", "/", "allow"),
    ]
    redirects_df = table(spark, redirects, url=pa.string(), target=pa.string())
    result_df = apply_url_rules(
        make_pages_df(spark, pages), rule_table(spark, rules), redirects_df
    )
    assert rows(result_df, "page_id", "rule", "verdict", "blocked_alias") == [
        (1, None, "block", "bad.org/"),
        (2, None, "block", "bad.org/"),
        (3, "good.org/", "allow", None),
        (4, None, "allow", None),
        (5, None, "allow", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(make_pages_df(spark, []), rule_table(spark, [])).isEmpty()


def test_sample_verdicts_match_naive_implementation(spark, sample_dir):
    results = queries.url_verdicts(spark, sample_dir).collect()
    assert len(results) == read_corpus_table(spark, sample_dir, "pages").count()
    assert all(
        (page.rule, page.verdict) == match_rule_naively(page.host, page.path)
        for page in results
    )
