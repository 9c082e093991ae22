import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from flightlens.llm.url_filter import (
    UrlRule,
    extract_host_and_path,
    classify_urls,
    train_url_model,
)
from tests.llm.corpora import generate_random_text, table, add_conflicting_columns

LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seeds):
    """Generate labelled URLs. Half of the blocked ones have a spam keyword in the host, half in the path."""
    rows = []
    for seed in seeds:
        name, neutral_word, page = generate_random_text(seed, 3).split()
        spam_keyword = random.Random(seed).choice(["casino", "pills"])
        host, path = [
            (spam_keyword, page),
            (neutral_word, spam_keyword),
            (neutral_word, page),
            (neutral_word, page),
        ][seed % 4]
        rows.append((f"https://{name}-{host}.example/{path}", seed % 4 < 2))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_urls(range(300)), (None, True), ("http://x.example/", None)]
    return train_url_model(
        add_conflicting_columns(table(spark, rows, LABELLED_SCHEMA)), buckets=2048
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    classified = classify_urls(
        table(spark, make_labelled_urls(range(1000, 1200)), LABELLED_SCHEMA), model
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in classified]) > 0.97
    )


def test_training_converges_to_regularized_loss_minimum(spark, model):
    labelled_df = table(spark, make_labelled_urls(range(300)), LABELLED_SCHEMA)
    rows = labelled_df.select(
        model.features(*extract_host_and_path(col("url"))), "blocked"
    ).collect()
    features = np.array(
        [np.bincount(row[0], minlength=len(model.weights)) for row in rows]
    )
    labels = np.array([row.blocked for row in rows])

    def gradient_norm(weights):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        return np.linalg.norm(errors @ features + 3 * weights)

    assert gradient_norm(model.weights) <= 0.01 * gradient_norm(0 * model.weights)


def test_longest_matching_rule_overrides_model(spark, model, capsys):
    rules = [
        UrlRule("allow", "com"),
        UrlRule("block", "example.com", "/en/"),
        UrlRule("allow", "www.example.com", "/en/"),
        UrlRule("allow", "tie.org"),
        UrlRule("block", "tie.org"),
    ]
    expected = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/casino": (
            "notexample.com",
            "/en/casino",
            "com/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://b/": ("example.com", "", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "x://É-casino.example/\n": ("É-casino.example", "/\n", None, "block"),
        "http://a.com/"
        + "p" * 500_000: ("a.com", "/" + "p" * 500_000, "com/", "allow"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    pages = add_conflicting_columns(
        table(spark, [(url,) for url in [*expected, *expected]], "url string")
    )
    classified = classify_urls(pages, model, rules).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert [(row[0], row[1:]) for row in classified.collect()] == [
        *expected.items()
    ] * 2
    classify_urls(
        spark.range(3).selectExpr("string(id) AS url"), model, rules
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_empty_tables(spark):
    untrained_model = train_url_model(table(spark, [], LABELLED_SCHEMA), buckets=16)
    pages = table(spark, [("http://casino.example/",)], "url string")
    assert classify_urls(pages, untrained_model).select(
        "block_score", "verdict"
    ).first() == (0.5, "allow")
    assert classify_urls(pages.limit(0), untrained_model).collect() == []
