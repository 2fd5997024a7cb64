"""URL filtering matches a brute-force evaluation of every rule. All URLs are synthetic."""

import random
import re
from itertools import product

from halfstar.llm import urls
from halfstar.session import create_small_df
from tests.compare import assert_rows_equal, get_physical_plan, rows_of
from tests.llm.corpora import assert_clashing_columns_kept, with_clashing_columns
from tests.llm.plain import ASCII_LOWER

SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "a.example.org", ""),
    ("block", "com", "/De/"),
    ("block", "é.com", "/(x)+"),
    (None, "net", "/"),
]


def create_urls_df(spark, addresses):
    return create_small_df(spark, zip(addresses), "url string")


def create_site_rules(spark, rows=SITE_RULES):
    return urls.site_rules(
        create_small_df(spark, rows, "action string, host string, path string")
    )


def create_pattern_rules(spark, rows):
    return urls.pattern_rules(
        create_small_df(spark, rows, "action string, pattern string")
    )


def by_every_site(url: str | None) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(ASCII_LOWER), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, action)
        for action, domain, path_prefix in SITE_RULES
        if action and f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_site_rules_match_subdomains_and_prefer_longest_match(spark):
    hosts = [
        "org",
        "EXAMPLE.org",
        "a.example.org",
        "badexample.org",
        "example.org:80",
        "x.com",
    ]
    hosts += [
        "u@example.org",
        "example.org.net",
        "é.com",
        "É.com",
        "",
        ".org",
        "a\n.org",
        "K.org",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/en/12?x",
        "/en/2",
        "/De/#a",
        "/de/",
        "?/es/",
        "#/",
    ]
    paths.append("/(x)+\n")
    addresses = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    addresses += [None, "", "example.org/es/", "x?u=ftp://example.org/es/://y"]
    addresses.append("://" + "a." * 50_000 + "org/")
    result_df = urls.filter_urls(
        create_urls_df(spark, addresses * 2), create_site_rules(spark)
    )
    assert_rows_equal(result_df.drop("priority"), map(by_every_site, addresses * 2))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_patterns_respect_token_boundaries_and_site_rule_precedence(spark):
    block_patterns = ["^casino^", "||ads.*/banner", "track", "net/get?id=", "(x"]
    rules = [("block", pattern) for pattern in block_patterns] + [
        ("allow", "track"),
        ("allow", None),
    ]
    rule_by_url = {
        "http://big-CASINO.net/": "^casino^",
        "http://x.net/a?game=casino": "^casino^",
        "http://occasinos.net/#casino": None,
        "http://m.ads.x.net/img/banners": "||ads.*/banner",
        "http://ads.net/banner": "||ads.*/banner",
        "http://roads.net/banner": None,
        "http://x.net/ads.y/banner": None,
        "http://x.net/soundtracks": "track",
        "http://x.net/get?id=7": "net/get?id=",
        "http://x.net/(x": "(x",
        "http://casino.org/": "org/",
    }
    result_df = urls.filter_urls(
        create_urls_df(spark, rule_by_url),
        create_pattern_rules(spark, rules).union(create_site_rules(spark)),
    )
    expected = [
        (*row, "block" if row[1] in block_patterns else "allow")
        for row in rule_by_url.items()
    ]
    assert_rows_equal(result_df.select("url", "rule", "verdict"), expected)


def reference_match_patterns(url: str, rules: list[tuple]) -> tuple:
    address = re.search("://([^#]*)", url)[1]
    metachar_regexes = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}

    def matches(pattern: str) -> bool:
        body = "".join(
            metachar_regexes.get(char, re.escape(char))
            for char in pattern.removeprefix("||")
        )
        anchor = r"^(?:[^/?]*\.)?" if pattern.startswith("||") else ""
        return bool(re.search(anchor + body, address, re.IGNORECASE))

    matching_rules = [
        (len(pattern), action, pattern) for action, pattern in rules if matches(pattern)
    ]
    return url, *max(matching_rules, default=(0, "allow", None))[1:]


def test_indexed_pattern_lookup_matches_brute_force(spark):
    rng = random.Random(2)
    words = ["ad", "ads", "bad", "X1", "shop", "net", "a"]

    def join_random_words(separators: str, count: int) -> str:
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(count))

    prefixes = rng.choices(["", "||", "^", "/", "."], k=150)
    rules = [
        (rng.choice(["allow", "block"]), prefix + join_random_words("./*^?-", 2))
        for prefix in prefixes
    ]
    paths = [rng.choice("/?") + join_random_words("/.?-#", 4) for _ in range(800)]
    addresses = [f"http://{join_random_words('.-', 2)}net{path}" for path in paths]
    result_df = urls.filter_urls(
        create_urls_df(spark, addresses), create_pattern_rules(spark, rules)
    )
    expected = [reference_match_patterns(url, rules) for url in addresses]
    assert_rows_equal(result_df.select("url", "verdict", "rule"), expected)
    assert len({row[2] for row in expected}) > 50


def test_candidate_rules_are_pruned_by_rare_token_index(spark, as_if_large):
    rng = random.Random(1)
    rules_df = create_site_rules(
        spark, [("block", f"site{n}.example.com", "/www/") for n in range(0, 6000, 2)]
    )
    site_ids = [rng.randrange(6000) for _ in range(3000)] + [0] * 3000
    urls_df = create_urls_df(
        spark, [f"https://site{n}.example.com/www/page" for n in site_ids]
    )
    addresses_df = urls_df.select(urls._normalise_address(urls_df.url).alias("address"))
    num_blocked = sum(n % 2 == 0 for n in site_ids)
    assert urls.candidate_rules(addresses_df, rules_df).count() == num_blocked
    assert (
        urls.filter_urls(urls_df, rules_df).where("verdict = 'block'").count()
        == num_blocked
    )


def test_preserves_extra_columns_and_handles_empty_inputs(spark):
    urls_df = with_clashing_columns(
        create_urls_df(spark, ["http://x.org/"])
    ).selectExpr("*", "1 AS verdict")
    result_df = urls.filter_urls(urls_df, create_site_rules(spark, []), default="block")
    assert_rows_equal(
        result_df.select("host", "rule", "verdict"), [("x.org", None, "block")]
    )
    assert_clashing_columns_kept(result_df)
    assert (
        rows_of(urls.filter_urls(create_urls_df(spark, []), create_site_rules(spark)))
        == []
    )
