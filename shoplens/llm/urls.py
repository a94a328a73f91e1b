"""URL filtering: policy rules first, a logistic regression on hashed character n-grams for the rest.

A rule names a host and the beginning of a path and holds for that host and
its subdomains; the longest rule that fits decides. URLs that no rule covers
get the verdict of a classifier trained on a small labelled URL table.
Everything runs as DataFrame expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import with_any_columns
from shoplens.llm.storage import written

# The classifier is fitted on at most this many labelled URLs, taken in hash order.
LABELLED_URLS = 20_000
FEATURES = 1 << 14
GRAM = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict (allow or block) for URLs below `pattern`, a host directly followed by the start of a path."""

    verdict: str
    pattern: str


def with_url_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Add `host` (A-Z lower-cased) and `path`; both are empty for NULL and for text without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    return df.withColumns({
        "host": F.translate(F.regexp_extract(text, parts, 1), _UPPER, _LOWER),
        "path": F.regexp_extract(text, parts, 2),
    })


def _fits(rule: Rule) -> Column:
    host, slash, path = rule.pattern.partition("/")
    return (((F.col("host") == host) | F.col("host").endswith(f".{host}"))
            & F.col("path").startswith(slash + path))


def with_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `rule` and `rule_verdict` of the longest rule that fits, both NULL where none does.

    The rules become one expression, so a policy should hold hundreds of them at most.
    """
    longest = sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))
    none = F.lit(None).cast("string")
    return df.withColumns({
        "rule": F.coalesce(*[F.when(_fits(r), F.lit(r.pattern)) for r in longest], none),
        "rule_verdict": F.coalesce(*[F.when(_fits(r), F.lit(r.verdict)) for r in longest], none),
    })


def _grams(part: str, mark: str) -> Column:
    """Character n-grams of a URL part between end marks, tagged so that host and path grams differ."""
    text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(GRAM))))


def _with_grams(df: DataFrame) -> DataFrame:
    return df.withColumn("_grams", F.concat(_grams("host", "h"), _grams("path", "p")))


def train_url_model(labelled: DataFrame, max_rows: int = LABELLED_URLS) -> PipelineModel | None:
    """Fit the classifier on a table of `host`, `path` and `blocked` (0 or 1).

    At most `max_rows` different rows are used, chosen by a hash of the URL and
    so independent of their order. None when there is no labelled row.
    """
    order = F.xxhash64("host", "path")
    rows = labelled.filter(F.col("blocked").isNotNull()).select("host", "path", F.col("blocked").cast("double")).distinct()
    sample = written(_with_grams(rows.orderBy(order, "host", "path", "blocked").limit(max_rows)), "url-labels")
    if sample.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=0.001, maxIter=30),
    ]).fit(sample)


def judge_urls(df: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` to every row of `df`.

    Without a `labelled` table (url, blocked) the URLs that the policy itself
    decides serve as labels, and the classifier carries the policy over to the
    rest. `block_score` is the classifier's probability of `block`. With no
    labelled URL at all every undecided URL is allowed, with a NULL score.
    Columns of `df` under the added names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "block_score"]
    kept = df.drop(*[c for c in added if c != url])
    return with_any_columns(kept, [url], lambda own: _judged(own, rules, labelled, url, added))


def _judged(df: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None, url: str, added: list[str]) -> DataFrame:
    judged = with_rule(with_url_parts(df, url), rules)
    if labelled is None:
        labels = with_rule(with_url_parts(df.select(url), url), rules).filter(F.col("rule").isNotNull())
        labels = labels.withColumn("blocked", (F.col("rule_verdict") == "block").cast("int"))
    else:
        labels = with_url_parts(labelled)
    model = train_url_model(labels)
    if model is None:
        scored = judged.withColumn("block_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(_with_grams(judged))
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    scored = scored.withColumn("verdict", F.coalesce("rule_verdict", learned))
    return scored.select(*[c for c in df.columns if c not in added], *added)
