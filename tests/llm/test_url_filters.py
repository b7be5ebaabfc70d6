import random
from collections import Counter
from itertools import combinations

import pytest

from stopclock.llm.url_filters import classify_urls, build_listed_rules, mine_rules
from tests.llm.corpus import VOCABULARY, collect_multiset, with_conflicting_columns

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "Example.com/de/": "block",
    "org/fr/": "allow",
}


def create_labelled_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "http://WWW.Example.NET/en/1?x=/de/",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "x://example.com/de/\n://y#/z",
            "example.com",
            "/de/\n://y",
            "example.com/de/",
            "block",
        ),
        ("://org/fr/", "org", "/fr/", "org/fr/", "allow"),
        ("http://É.planet/", "É.planet", "/", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = with_conflicting_columns(
        create_urls_df(spark, [case[0] for case in cases])
    )
    empty_rules_df = mine_rules(create_labelled_urls_df(spark, []))
    classified_df = classify_urls(
        urls_df, build_listed_rules(spark, URL_RULES), empty_rules_df
    )
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)
    assert (
        classify_urls(
            create_urls_df(spark, []), build_listed_rules(spark, {}), empty_rules_df
        ).collect()
        == []
    )


def test_mined_rules_match_brute_force_and_block_unseen_urls(spark):
    rng, examples = random.Random(7), []
    for i in range(400):
        host = rng.choice(["free", "news", "casino", "shop"])
        path = rng.choice(["prize", "sport", "cart"])
        blocked = (
            host == "casino" or (host, path) == ("free", "prize") or rng.random() < 0.05
        )
        examples.append(
            (
                f"http://{host}.test/{path}/{i}",
                blocked,
                {f"host:{host}", "host:test", f"path:{path}"},
            )
        )
    counts = Counter(
        (tokens, blocked)
        for _, blocked, url_tokens in examples
        for size in (1, 2, 3)
        for tokens in combinations(sorted(url_tokens), size)
    )
    candidates = {
        tokens
        for tokens, _ in counts
        if counts[tokens, True] >= max(3, 9 * counts[tokens, False])
    }
    expected = {
        tokens
        for tokens in candidates
        if not any(set(other) < set(tokens) for other in candidates)
    }

    rows = [example[:2] for example in examples] + [
        (None, True),
        ("http://a.test/", None),
        examples[0][:2],
    ]
    mined_rules_df = mine_rules(
        with_conflicting_columns(create_labelled_urls_df(spark, rows))
    )
    assert (
        {tuple(row.tokens) for row in mined_rules_df.collect()}
        == expected
        == {("host:casino",), ("host:free", "path:prize")}
    )

    cases = [
        ("https://win.FREE-stuff.org/a/prize", "block", "host:free & path:prize"),
        ("https://free.org/sport", "allow", None),
        ("https://prize.org/free", "allow", None),
        ("https://casino.org/fr/", "allow", "host:casino"),
    ]
    classified_df = classify_urls(
        create_urls_df(spark, [case[0] for case in cases]),
        build_listed_rules(spark, URL_RULES),
        mined_rules_df,
    )
    assert collect_multiset(classified_df, "url", "verdict", "mined_rule") == Counter(
        cases
    )


def test_mining_scales_to_urls_with_many_shared_tokens(spark):
    path = "/".join(VOCABULARY[:200])
    mined_rules_df = mine_rules(
        create_labelled_urls_df(
            spark, [(f"http://a.test/{path}/{n}", True) for n in range(20)]
        )
    )
    tokens = ["host:a", "host:test", *(f"path:{word}" for word in VOCABULARY[:200])]
    assert sorted(row.tokens for row in mined_rules_df.collect()) == sorted(
        [token] for token in tokens
    )


@pytest.mark.parametrize("basket_tokens", [1, 5, 12])
def test_rule_confidence_and_support_are_exact_for_any_basket_size(
    spark, basket_tokens
):
    rng = random.Random(3)
    rows = [(f"no tokens {n}", True) for n in range(5)]
    counts = Counter()
    for i in range(300):
        letters = sorted(rng.sample("abcdefghijkl", rng.randint(1, 10)))
        blocked = {"a", "b"} <= set(letters) or {"j", "k", "l"} <= set(letters)
        rows.append((f"http://{i}/{'/'.join(letters)}", blocked))
        url_tokens = [f"path:{letter}" for letter in letters]
        counts.update(
            (tokens, blocked)
            for size in (1, 2, 3)
            for tokens in combinations(url_tokens, size)
        )
    confidence = {
        tokens: counts[tokens, True] / (counts[tokens, True] + counts[tokens, False])
        for tokens, _ in counts
    }
    candidates = {
        tokens
        for tokens in confidence
        if counts[tokens, True] >= 3 and confidence[tokens] >= 0.9
    }
    expected = {
        tokens: (confidence[tokens], counts[tokens, True] / len(rows))
        for tokens in candidates
        if not any(set(other) < set(tokens) for other in candidates)
    }
    mined_rules = mine_rules(
        create_labelled_urls_df(spark, rows), basket_tokens=basket_tokens
    ).collect()
    assert {
        tuple(row.tokens): (row.confidence, row.support) for row in mined_rules
    } == expected
    assert {("path:a", "path:b"), ("path:j", "path:k", "path:l")} <= set(expected)
