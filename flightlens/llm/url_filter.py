"""URL filtering with allow/block rules and a logistic regression fallback.

The model's features are the hashed character n-grams of the host and of the path. Both
training and scoring use only built-in expressions, so no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from flightlens.llm.frames import (
    balanced_sample,
    eager_shuffle_cleanup,
    checkpoint_and_free_shuffles,
)
from flightlens.llm.optimize import minimize

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A trained classifier with one weight per n-gram hash bucket, followed by the bias."""

    sizes: tuple[int, ...]
    weights: np.ndarray

    def features(self, host: Column, path: Column) -> Column:
        """Return a URL's distinct feature indices into ``weights``, including the bias index."""
        buckets = lit(len(self.weights) - 1)

        def hash_ngrams(text: Column, part: str, size: int) -> Column:
            ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{1,{size}}}))"), 1)
            return transform(
                ngrams, lambda ngram: pmod(F.hash(lit(part), ngram), buckets)
            )

        parts = {"host": host, "path": lower(path)}
        arrays = [
            hash_ngrams(text, part, size)
            for part, text in parts.items()
            for size in self.sizes
        ]
        return array_distinct(concat(*arrays, array(buckets)))

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds that a URL with these features should be blocked."""
        # Catalyst constant-folds this into one array; a literal per weight would bloat the plan.
        weights = from_json(lit(json.dumps(self.weights.tolist())), "array<double>")
        return aggregate(features, lit(0.0), lambda acc, index: acc + weights[index])


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the host, with A-Z lower-cased, and the path without query string or fragment.

    Both are empty for a URL that is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, n) for n in (1, 2)
    )
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower()), path


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def train_url_model(
    labelled: DataFrame,
    sizes: Sequence[int] = (3, 4, 5),
    buckets: int = 1 << 14,
    penalty: float = 3.0,
    tolerance: float = 0.01,
    max_examples: int = 100_000,
) -> UrlModel:
    """Train a classifier on ``url`` and the boolean ``blocked``, dropping rows with nulls.

    The model is fitted on at most ``max_examples`` distinct rows with an L2 ``penalty``, until the
    gradient norm falls to ``tolerance`` times its initial value. Spark aggregates the loss and
    gradient at each step. If there are no labelled rows, every URL scores 0.5 and is allowed.
    """
    untrained = UrlModel(tuple(sizes), np.zeros(buckets + 1))
    valid_rows = labelled.select(
        "url", col("blocked").cast("int").alias("label")
    ).dropna()
    sample = balanced_sample(valid_rows, col("url"), max_examples)
    host, path = extract_host_and_path(col("content"))
    examples = checkpoint_and_free_shuffles(
        sample.withColumns({"host": host, "path": path}).select(
            "label",
            "weight",
            untrained.features(col("host"), col("path")).alias("features"),
        )
    )
    label = col("label")
    weight = col("weight")
    margin = col("margin")
    loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = replace(untrained, weights=weights).log_odds(col("features"))
        totals = (
            examples.withColumn("margin", log_odds)
            .withColumn("feature", explode("features"))
            .groupBy("feature")
            .agg(F.sum(weight * (_sigmoid(margin) - label)), F.sum(weight * loss))
            .toArrow()
        )
        features, *sums = (column.to_numpy() for column in totals.columns)
        gradient, losses = (
            np.bincount(features, values, len(weights)) for values in sums
        )
        # Every example has the bias feature, so its loss sum is the total loss.
        return (
            losses[-1] + penalty * (weights @ weights) / 2,
            gradient + penalty * weights,
        )

    with eager_shuffle_cleanup(labelled.sparkSession):
        return replace(untrained, weights=minimize(objective, buckets + 1, tolerance))


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule; block rules win ties."""
    candidates = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        candidates.append(
            when(matches, struct(name.alias("name"), verdict.alias("verdict")))
        )
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` of each ``url``.

    The longest match in ``rules`` determines the verdict, and block rules win ties. If no rule
    matches, ``rule`` is null and the URL is blocked when the model's score exceeds ``threshold``.
    A null or malformed URL is treated as an empty host and path. Preserves every row and does not
    shuffle.
    """
    host, path = col("host"), col("path")
    rule = _longest_matching_rule(rules, host, path)
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return (
        pages.withColumns(
            dict(zip(("host", "path"), extract_host_and_path(col("url"))))
        )
        .withColumn("rule", rule["name"])
        .withColumn("block_score", _sigmoid(model.log_odds(model.features(host, path))))
        .withColumn("verdict", coalesce(rule["verdict"], model_verdict))
    )
