"""Mixing documents to target weights per domain, with soft membership.

A classifier trained on labelled documents gives each document a probability for each
domain. Document rates (expected copies) are then fitted so that the expected tokens per
domain match the targets: least squares over nonnegative rates by projected gradient
steps from a rate of 1. A step moves each rate by the same few weights times its
probabilities and needs only a few sums over all documents. Past steps are replayed on each
row, so rates need not be stored between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinical_lake.llm.frames import bind, pick, text_key
from clinical_lake.operators.lookup import bounded_broadcast
from clinical_lake.operators.materialize import materialize

DOMAINS = ("clean", "low_quality", "toxic")
TARGETS = {"clean": 0.97, "low_quality": 0.03, "toxic": 0.0}
MAX_LABELLED = 20_000  # training documents; more add little to a linear model
FEATURES = 1 << 14
TOLERANCE = 1e-3  # error of a domain's tokens, as a share of its own target
LEAST_GAIN = 0.1  # share of the squared error that a step must remove for another one to follow
CAUTION = 0.01  # weight of documents whose rates have met their bounds in the length of a step
STORE_EVERY = 20  # steps replayed on each row before rates are stored


def domain_label(quality: Column, toxic: Column) -> Column:
    """Index in DOMAINS of a labelled document; null if a label is missing."""
    return F.when(quality.isNull() | toxic.isNull(), None).when(toxic == 1, 2.0).when(quality == 1, 0.0).otherwise(1.0)


def _featured(docs: DataFrame, *carried: str) -> DataFrame:
    """(*carried, n_tokens, features): lower-case words and punctuation runs, and how far they repeat."""
    terms = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"), F.lit(0))

    def with_repetition(words: Column) -> Column:
        kinds = F.array_distinct(words)
        share = F.floor(10 * F.size(kinds) / F.greatest(F.size(words), F.lit(1)))
        return F.struct(F.size(words).cast("long").alias("n"), F.array_append(kinds, F.concat(F.lit("distinct="), share.cast("string"))).alias("terms"))

    split = docs.select(*carried, bind(terms, with_repetition).alias("found"))
    split = split.select(*carried, F.col("found.n").alias("n_tokens"), F.col("found.terms").alias("terms"))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(split)
    return hashed.drop("terms")


def domain_posteriors(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, source, text_key, n_tokens, posterior) for each row of `docs`; posterior has one probability per domain.

    The classifier learns from at most `max_labelled` of the documents that `labels` (doc_id,
    quality, toxic) knows, picked by a hash of their ids. If it knows none, posteriors are null.
    """
    texts = pick(docs, "doc_id", "source", "text")
    known = pick(labels, "doc_id", "quality", "toxic").select(
        F.col("doc_id").alias("labelled_id"), domain_label(F.col("quality"), F.col("toxic")).alias("label")
    )
    # Labels of other documents must not take up the sample.
    known = known.where(F.col("label").isNotNull()).join(texts.select("doc_id").distinct(), F.col("labelled_id") == F.col("doc_id"), "left_semi")
    # At most `max_labelled` rows, so only their documents are read for training.
    known = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_labelled)
    labelled = texts.join(bounded_broadcast(known), F.col("doc_id") == F.col("labelled_id"))
    training = materialize(_featured(labelled, "label").select("features", "label"))
    featured = _featured(texts.withColumn("text_key", text_key(F.col("text"))), "doc_id", "source", "text_key")
    if training.isEmpty():
        return featured.select("doc_id", "source", "text_key", "n_tokens", F.lit(None).cast("array<double>").alias("posterior"))
    learner = LogisticRegression(family="multinomial", regParam=0.002, maxIter=40, standardization=False)
    scored = learner.fit(training).transform(featured)
    classes = vector_to_array("probability")
    posterior = bind(classes, lambda p: F.array(*(F.coalesce(F.get(p, F.lit(i)), F.lit(0.0)) for i in range(len(DOMAINS)))))
    return scored.select("doc_id", "source", "text_key", "n_tokens", posterior.alias("posterior"))


def _tokens_and_overlap(members: DataFrame, rate: Column, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per domain at these rates, and tokens per pair of domains of documents whose rates lie within their bounds."""
    domains = range(len(DOMAINS))
    member = [F.coalesce(F.get("posterior", F.lit(k)), F.lit(0.0)) for k in domains]
    rated = members.select("n_tokens", "posterior", rate.alias("now"))
    free = F.when((F.col("now") > 0) & (F.col("now") < most), F.col("n_tokens")).otherwise(0)
    sums = [F.col("now") * F.col("n_tokens") * p for p in member] + [free * p * q for p in member for q in member]
    found = np.array([x or 0.0 for x in rated.agg(*map(F.sum, sums)).first()])
    return found[: len(domains)], found[len(domains) :].reshape(len(domains), -1)


def fit_rates(members: DataFrame, targets: Mapping[str, float] = TARGETS, max_copies: float = math.inf) -> DataFrame:
    """`members` (n_tokens, posterior, ...) with `rate`, the expected copies of each document.

    `targets` are the domains' shares of all tokens. Their total is such that the domain
    with the largest share is used once on average, so that a scarce domain does not thin
    out the others: it is repeated instead. No rate exceeds `max_copies` (at least 1); with 1,
    documents that are kept or dropped meet the targets. A domain without any tokens has no
    target, and a document without a posterior has rate 1.

    Errors are weighed by how far rates must move to mend them, which makes a full step
    exact where no rate meets its bounds. Where targets contradict each other, as when clean
    documents look slightly toxic, steps end once they gain little, with rates still near 1.
    """
    present, overlap = _tokens_and_overlap(members, F.lit(1.0), math.inf)
    shares = [targets.get(d, 0.0) for d in DOMAINS]
    largest, used = max(zip(shares, present))
    total = used / largest if largest else 0.0
    wanted = np.array([min(share * total, max_copies * have) if have else 0.0 for share, have in zip(shares, present)])
    scale = np.where(wanted > 0, wanted, present)
    weights = step = np.linalg.pinv(overlap, hermitian=True)
    rate, reached, error, steps = F.lit(1.0), present, math.inf, 0
    while True:
        missing = wanted - reached
        before, error = error, missing @ weights @ missing
        if np.all(np.abs(missing) <= TOLERANCE * scale) or error > (1 - LEAST_GAIN) * before:
            return members.withColumn("rate", rate)
        moves = [F.coalesce(F.get("posterior", F.lit(k)), F.lit(0.0)) * F.lit(float(w)) for k, w in enumerate(step @ missing)]
        rate = F.least(F.lit(float(max_copies)), F.greatest(F.lit(0.0), sum(moves, rate)))
        steps += 1
        if steps % STORE_EVERY == 0:
            members = materialize(members.withColumn("rate", rate))
            rate = F.col("rate")
        reached, free = _tokens_and_overlap(members, rate, max_copies)
        step = np.linalg.pinv(free + CAUTION * overlap, hermitian=True)


def mix_documents(
    docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, max_copies: float = math.inf, max_labelled: int = MAX_LABELLED, keyed: bool = False
) -> DataFrame:
    """(doc_id, source, n_tokens, posterior, rate, copies) for each row of `docs` (doc_id, source, text).

    copies is the rate rounded up or down by a hash of id and text, so that it equals the rate
    on average and is the same in every run. Repeated rows are weighted one by one. A null
    or empty text has no tokens and the rate of its posterior. Without labels for any of
    the documents nothing is known of their domains, and each has rate 1. `keyed` adds text_key, for rows
    that share an id.
    """
    members = materialize(domain_posteriors(docs, labels, max_labelled))
    chance = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("mix")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    mixed = fit_rates(members, targets, max_copies).withColumn("copies", F.floor(F.col("rate") + chance))
    return mixed if keyed else mixed.drop("text_key")
