"""Classify URLs with allow/block list rules, falling back to association rules mined from labelled URLs."""

from collections.abc import Mapping
from functools import reduce
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from stopclock.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    restore_passthrough_columns,
    alias_passthrough_columns,
    settle,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_MINED_RULE_SCHEMA = (
    "tokens array<string>, key string, confidence double, support double"
)


def url_host() -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to the next `/`, `?` or `#`. Empty without a `://`."""
    return ascii_lower(_url_part(1))


def url_path() -> Column:
    return _url_part(2)


def url_tokens() -> Column:
    """Tokenize a URL into distinct lowercase letter sequences prefixed with their component, such as `host:example`."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        tokens = regexp_extract_all(lower(_url_part(group_index)), lit(r"\p{L}+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group_index)


def build_listed_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A table (`host`, `path`, `verdict`) from entries such as `{"example.net/en/": "allow"}`."""
    rules = [
        (host, slash + path, verdicts[rule])
        for rule in verdicts
        for host, slash, path in [rule.partition("/")]
    ]
    return spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).coalesce(1)


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.0005,
    min_urls: int = 3,
    min_confidence: float = 0.9,
    max_tokens: int = 3,
    basket_tokens: int = 8,
) -> DataFrame:
    """Mine itemsets of up to `max_tokens` tokens that predict `blocked`, from rows of `url` and `blocked`.

    A rule's support must reach both `min_support` of the distinct URLs and `min_urls`. A rule is pruned if a proper
    subset of it is also a rule. Its join `key` is its rarest token. Rows with a null are ignored, and a URL with
    conflicting labels counts as blocked. The result is empty if there are too few blocked URLs.

    FP-growth finds the frequent itemsets among blocked URLs. Its cost is exponential in the number of commonly shared
    tokens, so URLs with more than `basket_tokens` frequent tokens are mined with Apriori instead. All candidate
    itemsets are then counted over all URLs, so `basket_tokens` does not affect the result.
    """
    examples = settle(
        alias_passthrough_columns(labelled_urls, "url", "blocked")
        .dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(F.max(col("blocked").cast("boolean")).alias("blocked"))
        .select(
            monotonically_increasing_id().alias("example"),
            "blocked",
            url_tokens().alias("tokens"),
        )
    )
    total_count, blocked_count = examples.selectExpr(
        "count(*)", "count_if(blocked)"
    ).first()
    if blocked_count < (min_count := max(ceil(min_support * total_count), min_urls, 1)):
        return labelled_urls.sparkSession.createDataFrame([], _MINED_RULE_SCHEMA)

    occurrences = examples.select(
        "example", "blocked", explode_outer("tokens").alias("token")
    )
    count_exprs = [count_if("blocked").alias("hits"), count("*").alias("urls")]
    frequent_tokens = settle(
        occurrences.groupBy("token")
        .agg(*count_exprs)
        .where(col("hits") >= min_count)
        .dropna()
    )
    meets_confidence = col("hits") / col("urls") >= min_confidence
    # A token that is a rule by itself would make any longer rule containing it redundant.
    combinable_tokens = collect_list(when(~meets_confidence, col("token")))
    frequent_tokens = broadcast_if_small(frequent_tokens)
    baskets = settle(
        occurrences.where("blocked")
        .join(frequent_tokens, "token")
        .groupBy("example")
        .agg(
            collect_list("token").alias("items"), combinable_tokens.alias("combinable")
        )
    )
    # A frequent itemset must reach half the minimum count in either the small baskets or the large ones.
    half_min_count = ceil(min_count / 2)
    is_small_basket = size("items") <= basket_tokens
    candidates = _mine_with_fp_growth(
        baskets.where(is_small_basket), half_min_count, max_tokens
    )
    candidates += _mine_with_apriori(
        baskets.where(~is_small_basket), half_min_count, max_tokens
    )
    itemset_counts = (
        _match_itemsets(
            examples.withColumnRenamed("tokens", "own"),
            _with_join_keys(reduce(DataFrame.union, candidates), frequent_tokens),
        )
        .groupBy("tokens", "key")
        .agg(*count_exprs)
    )
    rules = _prune_redundant_rules(
        settle(itemset_counts.where((col("hits") >= min_count) & meets_confidence))
    )
    return settle(
        rules.selectExpr(
            "tokens",
            "key",
            "hits / urls AS confidence",
            f"hits / {total_count} AS support",
        )
    )


def _mine_with_fp_growth(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> list[DataFrame]:
    """Return the sorted itemsets of up to `max_tokens` tokens that occur in at least `min_count` baskets."""
    if (basket_count := baskets.count()) < min_count:
        return []
    # Subtract 0.5 so that rounding cannot raise the minimum count that FP-growth derives from `minSupport`.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    return [
        itemsets.where(size("items") <= max_tokens).selectExpr(
            "sort_array(items) AS tokens"
        )
    ]


def _mine_with_apriori(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> list[DataFrame]:
    """Return all single-token itemsets, plus longer ones in at least `min_count` baskets, built level by level."""
    itemsets = [
        baskets.selectExpr(
            "explode(transform(items, item -> array(item))) AS tokens"
        ).distinct()
    ]
    candidates = baskets.selectExpr(
        "combinable", "explode(transform(combinable, item -> array(item))) AS tokens"
    )
    for _ in range(1, 0 if baskets.isEmpty() else max_tokens):
        candidates = candidates.selectExpr(
            "*",
            "explode(filter(combinable, item -> item > element_at(tokens, -1))) AS next",
        )
        candidates = candidates.selectExpr(
            "combinable", "array_append(tokens, next) AS tokens"
        )
        itemsets.append(
            settle(
                candidates.groupBy("tokens")
                .count()
                .where(col("count") >= min_count)
                .select("tokens")
            )
        )
        candidates = candidates.join(broadcast_if_small(itemsets[-1]), "tokens", "semi")
    return itemsets


def _with_join_keys(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    return settle(
        itemsets.withColumn("token", explode("tokens"))
        .join(token_counts, "token")
        .groupBy("tokens")
        .agg(F.min(struct("urls", "token"))["token"].alias("key"))
    )


def _match_itemsets(urls: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join URLs to the itemsets contained in their `own` tokens, using an inverted index on the rarest token."""
    return (
        urls.withColumn("key", explode_outer("own"))
        .join(broadcast_if_small(itemsets), "key")
        .where("size(array_except(tokens, own)) = 0")
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    subsets = rules.selectExpr(
        "tokens", "explode(sequence(0, shiftleft(1, size(tokens)) - 2)) AS choice"
    ).selectExpr(
        "tokens", "filter(tokens, (token, place) -> getbit(choice, place) = 1) AS part"
    )
    return rules.join(
        subsets.join(rules.selectExpr("tokens AS part"), "part", "semi"),
        "tokens",
        "anti",
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its `verdict` (allow or block), and the matching rules.

    A listed rule matches its host and all subdomains by path prefix. The longest match wins and is reported in `rule`;
    ties go to the longer host, then to block. If none matches, a URL is blocked when it contains all tokens of a mined
    rule. The highest-confidence match is reported in `mined_rule` and `confidence`. A null URL, or one without `://`,
    has an empty host and path and is allowed. Each distinct URL is classified once.
    """
    input_df = alias_passthrough_columns(pages, "url")
    urls = input_df.select("url").distinct()
    matches = _match_listed_rules(urls, listed_rules).unionByName(
        _match_mined_rules(urls, mined_rules), allowMissingColumns=True
    )
    best_matches = settle(
        matches.groupBy("url").agg(
            F.max("listed").alias("listed"), F.max("mined").alias("mined")
        )
    )
    output_columns = {
        "host": url_host(),
        "path": url_path(),
        "rule": "listed.rule",
        "verdict": "coalesce(listed.verdict, if(mined IS NULL, 'allow', 'block'))",
        "mined_rule": "array_join(mined.tokens, ' & ')",
        "confidence": "mined.confidence",
    }
    # Force a sort-merge join: the matches grow with the input but compress so well that Spark would broadcast them.
    return restore_passthrough_columns(
        input_df.join(best_matches.hint("merge"), "url", "left"), pages, output_columns
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Match URLs to rules by host suffix and path prefix, trying suffixes with up to as many labels as any rule has."""
    rules = listed_rules.select(
        ascii_lower("host").alias("ending"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rule_count, max_labels = rules.selectExpr(
        "count(*)", "coalesce(max(size(split(ending, '[.]'))), 1)"
    ).first()
    host_suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    rule = concat("ending", "prefix")
    priority = struct(
        length(rule).alias("length"),
        length("ending").alias("depth"),
        "verdict",
        rule.alias("rule"),
    )
    return (
        urls.withColumn("host", url_host())
        .select("url", explode(host_suffixes).alias("ending"))
        .join(broadcast_if_small(rules, rule_count), "ending")
        .where(url_path().startswith(col("prefix")))
        .select("url", priority.alias("listed"))
    )


def _match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    matches = _match_itemsets(urls.withColumn("own", url_tokens()), mined_rules)
    return matches.select(
        "url", struct("confidence", "support", "tokens").alias("mined")
    )
