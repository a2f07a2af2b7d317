"""URL filter: host rules first, then logistic regression on hashed character
n-grams of host and path, trained from a small labelled URL table.

Everything runs as DataFrame operations and Spark ML inside the JVM.

Defined results:

* a null URL, or one without ``://``, has an empty host and path; no rule fits
  it and the classifier judges it by its intercept alone;
* repeated URLs are judged alike, and extra columns of the input stay;
* an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The host in lower case; empty without ``://``."""
    found = F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _UPPER, _LOWER)
    return F.coalesce(found, F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[HostRule], field: str) -> Column:
    """``field`` of the longest rule that fits, null if none does.

    Rules of one length are tried in the order given."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.lit(getattr(rule, field))).otherwise(out)
    return out


def character_ngrams(text: Column, sizes: Sequence[int]) -> Column:
    """All n-grams of the given sizes, as an array of strings."""
    grams = [
        F.when(F.length(text) >= n,
               F.transform(F.sequence(F.lit(1), F.length(text) - (n - 1)), lambda i, n=n: F.substring(text, i, F.lit(n))))
        .otherwise(F.array().cast("array<string>"))
        for n in sizes
    ]
    return F.concat(*grams)


def url_grams(host: Column, path: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """N-grams of host and path; the prefix keeps the two apart when hashed."""
    return F.concat(
        F.transform(character_ngrams(host, sizes), lambda g: F.concat(F.lit("h:"), g)),
        F.transform(character_ngrams(path, sizes), lambda g: F.concat(F.lit("p:"), g)),
    )


def fit_url_classifier(labelled: DataFrame, buckets: int = 1 << 14, regularisation: float = 0.01) -> PipelineModel:
    """Fit on ``labelled`` (url, junk: 1 or 0), a small hand-made table."""
    url = F.col("url")
    rows = labelled.select(url_grams(host_of(url), path_of(url)).alias("grams"), F.col("junk").cast("double").alias("junk"))
    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="junk", regParam=regularisation, maxIter=50)
    return PipelineModel([hashing, regression.fit(hashing.transform(rows.coalesce(1)))])


def filter_urls(pages: DataFrame, classifier: PipelineModel, rules: Sequence[HostRule] = (),
                url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, junk_score and verdict (allow or block).

    The longest fitting rule decides; without one, ``junk_score`` at or above
    ``threshold`` blocks.  Input columns named like the new ones are replaced."""
    host, path = F.col("host"), F.col("path")
    own = ["host", "path", "rule", "junk_score", "verdict"]
    kept = [c for c in pages.columns if c not in own]
    parts = pages.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    scored = classifier.transform(parts.withColumn("grams", url_grams(host, path)))
    score = vector_to_array("probability")[1]
    return scored.select(
        *(F.col(f"row.`{c}`") for c in kept), host, path,
        longest_rule(host, path, rules, "name").alias("rule"), score.alias("junk_score"),
        F.coalesce(longest_rule(host, path, rules, "verdict"),
                   F.when(score >= threshold, "block").otherwise("allow")).alias("verdict"),
    )
