"""URL filter: rules first, gradient-boosted trees on lexical features for the rest.

Trees learn from labelled URLs what blocked URLs look like: length, path
depth, share of digits, character entropy, parameters, and how often URLs with
the same host suffix were blocked. That rate leaves out the URL's own domain,
so the trees can neither read a label off it nor condemn a whole suffix for one
labelled domain. Both kinds of labels weigh the same, and a URL is blocked only
where the trees are sure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.inputs import read, written

#: Labelled URLs to learn from, at most.
FIT_ROWS = 10_000
#: Probability from which on a URL without a rule is blocked.
SURE = 0.8
#: Host and path of a rule, and its verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_verdict(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own, start, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        rule, verdict = F.when(fits, own + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def suffix_and_domain(host: str) -> tuple[str, str]:
    parts = host.split(".")
    return parts[-1], ".".join(parts[-2:])


@dataclass
class UrlModel:
    """Trees, and for each suffix and domain the number of labelled URLs and of the blocked ones among them."""

    trees: GBTClassificationModel | None
    seen: dict[str, tuple[int, int]]


def features(seen: dict[str, tuple[int, int]]):
    """A function from the URL and its host to the features of the trees."""

    def numbers(url: str, host: str) -> list[float]:
        behind = url.partition("://")[2][len(host) :]  # the characters of a host would give its labels away
        length = max(len(behind), 1)
        counts = np.array([behind.count(c) for c in set(behind)] or [1]) / length
        path, _, query = behind.partition("?")
        (labelled, blocked), (own, own_blocked) = (seen.get(name, (0, 0)) for name in suffix_and_domain(host))
        return [
            float(len(behind)), float(len(host)), float(host.count(".")), float(path.count("/")), sum(map(str.isdigit, behind)) / length,
            float(-(counts * np.log2(counts)).sum()), float(query.count("=")), float(sum(map(str.isdigit, host))), float("-" in host),
            (blocked - own_blocked + 1) / (labelled - own + 2),
        ]

    @F.pandas_udf("array<double>")
    def of(urls: pd.Series, hosts: pd.Series) -> pd.Series:
        return pd.Series([numbers(u or "", h or "") for u, h in zip(urls, hosts, strict=True)])

    return of


def fit(labelled: DataFrame) -> UrlModel:
    """Learn from ``labelled`` (``url``, ``host``, ``blocked`` as 0 or 1): at most FIT_ROWS rows, picked by a hash.

    Without labels of both kinds there are no trees.
    """
    some = written(labelled.dropna().orderBy(F.xxhash64("url"), "url").limit(FIT_ROWS).coalesce(1), "labelled_urls")
    own = some.select("host", "blocked").toPandas()  # bounded by FIT_ROWS
    if own["blocked"].nunique() < 2:
        return UrlModel(None, {})
    names = own.assign(name=[sorted(set(suffix_and_domain(h))) for h in own["host"]]).explode("name")
    counts = names.groupby("name")["blocked"].agg(["size", "sum"])
    seen = {name: (int(n), int(blocked)) for name, n, blocked in counts.itertuples()}
    share = float(own["blocked"].mean())
    weight = F.when(F.col("blocked") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    train = some.select(array_to_vector(features(seen)("url", "host")).alias("features"), F.col("blocked").cast("double").alias("label"), weight.alias("weight"))
    return UrlModel(GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="weight").fit(train), seen)


def judged(pages: DataFrame, rules=RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, rule, verdict and probability of being blocked for every row.

    URLs that a rule decides are the labelled ones. Null URLs and URLs without
    ``://`` have an empty host and path; the trees judge them like any other.
    Without labels of both kinds nothing is known of URLs without a rule: their
    probability is 0.5 and they are allowed.
    Repeated rows are judged alike; other columns are ignored.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = rule_verdict(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "said": verdict})
    model = fit(ruled.where("said is not null").select("url", "host", (F.col("said") == "block").cast("int").alias("blocked")))
    if model.trees is None:
        scored = ruled.withColumn("chance", F.lit(0.5))
    else:
        ready = ruled.withColumn("features", array_to_vector(features(model.seen)("url", "host")))
        scored = model.trees.transform(ready).withColumn("chance", vector_to_array("probability")[1])
    learned = F.when(F.col("chance") >= SURE, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("said", learned).alias("verdict"), F.col("chance").alias("block_probability"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judged(read(spark, data_dir, "pages"))
