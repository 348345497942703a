"""URL filter: explicit host and path rules, and a character model for all other URLs.

The model compares how likely a URL is among accepted and among rejected ones. Each side is
a Markov model of the characters that mixes contexts of two, one and no characters, with
weights after Witten and Bell: the more often a context was seen and the fewer characters
follow it, the more it counts. The log-likelihood difference per character is held
against a threshold chosen on labelled URLs that the models have not seen.

The model table has one row per three characters of a fixed alphabet, whatever the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clinical_lake.llm.frames import pick
from clinical_lake.operators.lookup import bounded_broadcast
from clinical_lake.operators.materialize import materialize

# The characters that models tell apart; ^ and ~ stand for the ends of a URL, ? for all others.
ALPHABET = "^~?abcdefghijklmnopqrstuvwxyz0123456789./-_"
HELD_OUT = 5  # one in so many labelled URLs is kept for the threshold
BINS_PER_UNIT = 200


@dataclass(frozen=True)
class UrlRule:
    """A verdict (allow or block) for a host with its subdomains, below a path prefix that starts with /."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule], field: str) -> Column:
    """`field` of the longest rule that fits, or null."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: -len(r.name))
    return F.coalesce(*(F.when(fits(r), F.lit(getattr(r, field))) for r in ordered), F.lit(None).cast("string"))


def _trigrams(urls: DataFrame) -> DataFrame:
    """`urls` (host, path, ...) with one row per character: the character after the two before it."""
    known = F.regexp_replace(F.lower(F.concat("host", "path")), r"[^a-z0-9./\-_]", "?")
    text = F.concat(F.lit("^^"), known, F.lit("~"))
    return urls.withColumn("text", text).select(
        "*", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 2), lambda i: F.substring("text", i, F.lit(3)))).alias("gram")
    ).drop("text")


def _smoothed(counts: DataFrame, length: int) -> DataFrame:
    """(gram, accepted, rejected) probabilities of the last of `length` characters given those before it.

    `counts` has (gram, accepted, rejected) of exactly that length; grams never seen get
    the probabilities of the shorter context.
    """
    sides = ("accepted", "rejected")
    shorter = "substring(gram, 2)"
    if length == 1:
        alike = (F.lit(1 / len(ALPHABET)).alias(s) for s in sides)
        lower = counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ALPHABET))).alias("gram"), *alike)
        grams = lower.select("gram")
        lower = lower.withColumnRenamed("gram", "tail")
        tail = F.col("gram")
    else:
        tails = counts.groupBy(F.expr(shorter).alias("gram")).agg(*(F.sum(s).alias(s) for s in sides))
        lower = _smoothed(tails, length - 1).withColumnRenamed("gram", "tail")
        firsts = F.array(*map(F.lit, ALPHABET))
        grams = lower.select(F.explode(firsts).alias("first"), "tail").select(F.concat("first", "tail").alias("gram"))
        tail = F.expr(shorter)
    context = F.expr(f"substring(gram, 1, {length - 1})")
    seen = counts.groupBy(context.alias("context")).agg(
        *(F.sum(s).alias(f"{s}_n") for s in sides), *(F.count_if(F.col(s) > 0).alias(f"{s}_kinds") for s in sides)
    )
    rows = (
        grams.withColumns({"tail": tail, "context": context})
        .join(lower.withColumnsRenamed({s: f"{s}_lower" for s in sides}), "tail")
        .join(counts, "gram", "left")
        .join(seen, "context", "left")
        .na.fill(0)
    )
    weight = lambda s: F.col(f"{s}_n") + F.col(f"{s}_kinds")
    mixed = lambda s: F.when(weight(s) > 0, (F.col(s) + F.col(f"{s}_kinds") * F.col(f"{s}_lower")) / weight(s)).otherwise(F.col(f"{s}_lower"))
    return rows.select("gram", *(mixed(s).alias(s) for s in sides))


def train_models(labelled: DataFrame) -> DataFrame:
    """(gram, gain) for all three-character strings: log of accepted over rejected probability.

    `labelled` has (host, path, accepted), the last a boolean. Without rows every gain is 0.
    """
    counts = _trigrams(labelled).groupBy("gram").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    return _smoothed(materialize(counts), 3).select("gram", (F.log("accepted") - F.log("rejected")).alias("gain"))


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(host, path, ..., score) with the mean gain per character of each distinct row of `urls`."""
    # At most len(ALPHABET) ** 3 rows, by construction.
    gains = bounded_broadcast(model)
    return _trigrams(urls).join(gains, "gram").groupBy(*urls.columns).agg(F.avg("gain").alias("score"))


def choose_threshold(scored: DataFrame) -> float:
    """The score that best parts accepted from rejected rows of `scored` (accepted, score), both sides weighing alike.

    Scores are counted in fine bins. If a side is missing, the threshold is 0.
    """
    bins = scored.groupBy(F.floor(F.col("score") * BINS_PER_UNIT).alias("bin")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    totals = bins.agg(F.sum("good"), F.sum("bad")).first()
    if not totals[0] or not totals[1]:
        return 0.0
    below = Window.orderBy("bin")
    gain = F.sum(F.col("bad") / totals[1] - F.col("good") / totals[0]).over(below)
    best = bins.select("bin", gain.alias("gain")).orderBy(F.desc("gain"), "bin").first()
    return (best["bin"] + 1) / BINS_PER_UNIT if best["gain"] > 0 else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for each row of `pages` (page_id, url).

    A URL that a rule fits takes the verdict of the longest such rule; these URLs also
    train the models. Any other URL is allowed if its score reaches the threshold. A null
    URL has empty parts and is judged like any other. Repeated rows get the same verdict.
    """
    host, path = url_parts(F.col("url"))
    urls = pick(pages, "page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumns({f: matching_rule(F.col("host"), F.col("path"), rules, a) for f, a in (("rule", "name"), ("ruled", "verdict"))})
    distinct = urls.groupBy("host", "path").agg(F.first("ruled").alias("ruled"))
    distinct = materialize(distinct.withColumn("held_out", F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0))
    labelled = distinct.where(F.col("ruled").isNotNull()).withColumn("accepted", F.col("ruled") == "allow")
    model = materialize(train_models(labelled.where(~F.col("held_out")).select("host", "path", "accepted")))
    threshold = choose_threshold(score_urls(labelled.where("held_out").select("host", "path", "accepted"), model))
    scores = materialize(score_urls(distinct.select("host", "path"), model))
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return urls.join(scores, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "score"
    )
