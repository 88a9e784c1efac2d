"""URL allow/block classification using only Spark SQL expressions.

A logistic regression on hashed character n-grams of the host and path scores every URL. Explicit rules override it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode_outer,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tallyhouse.llm.text import ascii_lower, or_empty
from tallyhouse.plans.scratch import checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GRAM_SIZES, _BUCKETS = (3, 4, 5), 1 << 15
_BIAS_INDEX = _BUCKETS


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, followed by the bias."""

    weights: Sequence[float]

    def risk(self, features: Column) -> Column:
        """Return the probability that a URL with these hashed n-grams should be blocked."""
        weights = split(
            lit(",".join(f"{weight:.4g}" for weight in self.weights)), ","
        ).cast("array<float>")

        def add_weight(acc: Column, feature: Column) -> Column:
            return struct(
                (acc["sum"] + weights[feature]).alias("sum"),
                (acc["count"] + 1).alias("count"),
            )

        initial = struct(lit(0.0).alias("sum"), lit(0).alias("count"))
        dot_product = aggregate(
            features,
            initial,
            add_weight,
            lambda acc: acc["sum"] * _normalized_feature_value(acc["count"]),
        )
        return 1 / (1 + exp(-dot_product - self.weights[_BIAS_INDEX]))


def train_url_model(
    labelled_urls: DataFrame, *, steps: int = 15, rate: float = 1.5, l2: float = 1e-5
) -> UrlModel:
    """Train a model on the `url` and boolean `blocked` columns with full-batch AdaGrad, one aggregation per step.

    Unlabelled rows are skipped. With no labels, the model allows every URL.
    """
    parsed = labelled_urls.filter(col("blocked").isNotNull()).select(
        *_parse_host_and_path("url"), col("blocked").cast("int")
    )
    examples, metrics = checkpoint_with_metrics(
        parsed.select(_extract_features().alias("features"), "blocked"), rows=count("*")
    )
    weights = [0.0] * _BUCKETS + [-1.0]
    squared_gradient_sums = [1e-7] * (_BUCKETS + 1)
    for _ in range(steps if metrics["rows"] else 0):
        for feature, gradient_sum in _compute_gradient(
            examples, UrlModel(weights)
        ).collect():
            gradient = gradient_sum / metrics["rows"] + l2 * weights[feature]
            squared_gradient_sums[feature] += gradient * gradient
            weights[feature] -= (
                rate * gradient / math.sqrt(squared_gradient_sums[feature])
            )
    return UrlModel(tuple(weights))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the model's `risk`, the name of the applied `rule` and the `verdict` to every row.

    The host follows the first `://` and is ASCII-lowercased. A URL that is null or has no `://` gets an empty host and
    path and is classified as usual. The longest matching rule takes precedence; ties go to the longer host, then to the
    block rule. If no rule matches, `rule` is null and the URL is blocked when its risk is at least `threshold`.
    Duplicate rows are classified independently, empty input gives empty output, and existing columns with the output
    names are overwritten.
    """
    host, path = _parse_host_and_path(url)
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    rule_conditions = [
        (rule, rule.fits(col("host"), col("path"))) for rule in ranked_rules
    ]
    model_verdict = when(col("risk") >= threshold, BLOCK).otherwise(ALLOW)
    decision_columns = {
        "rule": coalesce(
            *(when(condition, rule.name) for rule, condition in rule_conditions),
            lit(None).cast("string"),
        ),
        "verdict": coalesce(
            *(when(condition, rule.verdict) for rule, condition in rule_conditions),
            model_verdict,
        ),
    }
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumn("risk", model.risk(_extract_features())).withColumns(
        decision_columns
    )


def _parse_host_and_path(url: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _extract_features() -> Column:
    """Return the distinct hash buckets of all n-grams, treating host and path n-grams as separate features.

    Digits are normalized to 0 because page numbers carry no signal.
    """

    def hash_ngrams(column: str, size: int) -> Column:
        normalized = concat(lit("."), regexp_replace(ascii_lower(column), "[0-9]", "0"))
        ngrams = regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), lit(_BUCKETS))
        )

    return array_distinct(
        concat(
            *(
                hash_ngrams(column, size)
                for column in ("host", "path")
                for size in _GRAM_SIZES
            )
        )
    )


def _normalized_feature_value(n_features: Column) -> Column:
    """Return the per-feature value that gives a URL's feature vector unit L2 norm."""
    return 1 / sqrt(greatest(n_features, lit(1)))


def _compute_gradient(examples: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the gradient of the summed log loss by feature, with at most one row per weight."""
    errors = examples.select(
        "features", (model.risk(col("features")) - col("blocked")).alias("error")
    )
    exploded = errors.withColumn(
        "feature", explode_outer(array_append("features", _BIAS_INDEX))
    )
    value = when(col("feature") == _BIAS_INDEX, 1.0).otherwise(
        _normalized_feature_value(F.size("features"))
    )
    return exploded.groupBy("feature").agg(F.sum(col("error") * value))
