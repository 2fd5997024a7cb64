"""URL filtering with an inverted index of rules, using only built-in DataFrame functions.

A token is a lowercased run of ASCII letters and digits. Each rule lists tokens that a matching URL
must contain, and is indexed by the one that occurs in the fewest URLs. Joining a URL's tokens to
the index gives its candidate rules, and only their regexes are evaluated. The cost per URL is
therefore nearly independent of the number of rules.

A rules table has the columns `rule` (its text), `action`, `regex`, `tokens` and `priority`. The
regex is matched against the normalised address: the host, a '#', then the path and query.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    struct,
    substr,
    translate,
    when,
)

from halfstar.llm.frames import column, unique_column_name, expand_struct
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import materialize

# Wildcard token added to every URL; the index key for rules with no literal token.
ANY_TOKEN = ""

# Regex fragments for the start of the host or any of its labels, and for a token boundary.
LABEL_START = r"(?s)^(?:[^#]*\.)?"
TOKEN_BOUNDARY = r"(?:(?<![a-z0-9])|(?![a-z0-9]))"

# Site rules always take precedence over pattern rules.
SITE_PRIORITY = 1 << 32


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(text: Column, pattern: str = "[a-z0-9]+") -> Column:
    return array_distinct(regexp_extract_all(_ascii_lower(text), lit(pattern), 0))


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"(\p{Punct})", r"\\$1")


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)(([^?#]*)[^#]*)", group), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first '://' and '/', '?' or '#'; '' if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and '?' or '#'; '' if the URL has no '://'."""
    return _extract_url_part(url, 3)


def _normalise_address(url: Column) -> Column:
    return concat(extract_host(url), lit("#"), _extract_url_part(url, 2))


def site_rules(rules: DataFrame) -> DataFrame:
    """Build site rules from `action`, `host` and `path`, dropping rows where any of them is null.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence.
    """
    host = _ascii_lower(col("host"))
    path = col("path")
    rule_text = concat(host, path)
    regex = concat(lit(LABEL_START), _escape_regex(host), lit("#"), _escape_regex(path))
    # Exclude a token at the very end of the path, as it may be a prefix of a longer URL token.
    tokens = array_union(
        _extract_tokens(host), _extract_tokens(path, "[a-z0-9]++(?=[^a-z0-9])")
    )
    return rules.dropna(subset=["action", "host", "path"]).select(
        rule_text.alias("rule"),
        "action",
        regex.alias("regex"),
        tokens.alias("tokens"),
        (length(rule_text) + SITE_PRIORITY).alias("priority"),
    )


def pattern_rules(rules: DataFrame) -> DataFrame:
    """Build pattern rules from `action` and `pattern`, dropping rows where either is null.

    Patterns match case-insensitively anywhere in the host, path and query. '*' matches any text and
    '^' matches a token boundary. A leading '||' anchors the pattern to the start of a host label.
    For example, '^casino^' matches that word anywhere, and '||ads.*/banner' matches banners on
    hosts with the label 'ads'. The longest pattern takes precedence.
    """
    pattern = col("pattern")
    is_anchored = pattern.startswith("||")
    body = when(is_anchored, substr(pattern, lit(3))).otherwise(pattern)
    regex = _escape_regex(body)
    for escaped, replacement in {
        r"\*": ".*",
        r"\^": TOKEN_BOUNDARY,
        r"\/": "#?/",
        r"\?": r"#?\?",
    }.items():
        regex = replace(regex, lit(escaped), lit(replacement))
    prefix = when(is_anchored, LABEL_START).otherwise("(?s)")
    # Only a token with explicit boundaries on both sides is guaranteed to be a whole URL token.
    tokens = _extract_tokens(pattern, "(?<=[^a-z0-9*])[a-z0-9]++(?=[^a-z0-9*])")
    return rules.dropna(subset=["action", "pattern"]).select(
        pattern.alias("rule"),
        "action",
        concat(lit("(?i)"), prefix, regex).alias("regex"),
        tokens.alias("tokens"),
        length(pattern).cast("long").alias("priority"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest `token` in `url_tokens`, which has one row per URL and token."""
    rule_tokens = rules.select("*", explode_outer("tokens").alias("token")).drop(
        "tokens"
    )
    rule_tokens = rule_tokens.fillna({"token": ANY_TOKEN})
    with_counts = lookup_join(
        rule_tokens, ["token"], materialize(_token_counts(url_tokens, rule_tokens))
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    group_columns = "rule", "action", "regex", "priority"
    return with_counts.groupBy(*group_columns).agg(
        F.min(sort_key)["token"].alias("token")
    )


def _token_counts(url_tokens: DataFrame, rule_tokens: DataFrame) -> DataFrame:
    distinct_tokens = materialize(rule_tokens.select("token").distinct())
    occurrences = lookup_join(
        url_tokens.select("token"), ["token"], distinct_tokens, how="inner"
    )
    return occurrences.groupBy("token").count()


def candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each `address` to the rules indexed by its tokens, without evaluating their regexes."""
    tokens = array_append(_extract_tokens(col("address")), ANY_TOKEN)
    url_tokens = addresses.select("address", explode(tokens).alias("token"))
    rule_index = materialize(index_rules(rules, url_tokens))
    return lookup_join(url_tokens, ["token"], rule_index, how="inner")


def filter_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule` and `priority`, and the `verdict`.

    The matching rule with the highest priority applies; ties prefer 'block' over 'allow', then the
    rule text that sorts last. If no rule matches, `rule` is null and the verdict is `default`. A
    URL that is null or has no '://' gets an empty host and path. All rows are preserved, duplicate
    URLs are evaluated once, and long URLs are not truncated. Existing columns with these names are
    overwritten, and an empty table stays empty.

    Rules and verdicts are broadcast only if they pass a size check; otherwise hot tokens and hot
    URLs are salted.
    """
    addresses = pages.select(_normalise_address(column(url)).alias("address"))
    candidates = candidate_rules(materialize(addresses.distinct()), rules)
    # Sorting lets Spark reuse each compiled regex across consecutive rows.
    sorted_candidates = candidates.sortWithinPartitions("regex")
    rank = struct(
        "priority", (col("action") == "block").alias("blocks"), "rule", "action"
    )
    rank_if_matched = when(regexp_instr("address", "regex") > 0, array(rank))
    best_matches = sorted_candidates.select(
        "address", explode(rank_if_matched).alias("rank")
    ).groupBy("address")
    best_matches = materialize(best_matches.agg(F.max("rank").alias("winner")))

    row_col = unique_column_name(pages, "row")
    packed = pages.select(
        struct("*").alias(row_col), _normalise_address(column(url)).alias("address")
    )
    match_col = unique_column_name(pages, "winner")
    joined = lookup_join(packed, ["address"], best_matches).select(
        f"{row_col}.*", col("winner").alias(match_col)
    )
    verdict = struct(
        extract_host(column(url)).alias("host"),
        extract_path(column(url)).alias("path"),
        col(match_col)["rule"].alias("rule"),
        col(match_col)["priority"].alias("priority"),
        coalesce(col(match_col)["action"], lit(default)).alias("verdict"),
    )
    return expand_struct(joined, verdict).drop(match_col)
