"""Quality rules for documents, tightened by the record of the host they come from.

Each document is measured and held against fixed rules. Failures are counted per host,
and the host's failure rate is shrunk towards the rate of all hosts by a beta prior fitted
to them, so a host with few documents is not judged on chance. The host's verdict is
joined back to its documents. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinical_lake.llm.frames import bind, pick, text_key
from clinical_lake.operators.lookup import checked_broadcast
from clinical_lake.operators.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUP_LINE_SHARE = 0.3
MAX_HOST_FAILURE_RATE = 0.5


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many of the words lie in a window of `window` words that occurs twice or more among them."""
    hashed = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    of_window = lambda hashes: F.transform(
        F.slice(hashes, 1, F.size(hashes) - (window - 1)),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + n) for n in range(1, window))),
    )
    placed = lambda hashes: F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    at = lambda ordered, i: F.get(ordered, i)["hash"]
    repeats = lambda ordered: F.sort_array(
        F.transform(
            F.filter(ordered, lambda w, i: w["hash"].eqNullSafe(at(ordered, i - 1)) | w["hash"].eqNullSafe(at(ordered, i + 1))),
            lambda w: w["at"],
        )
    )
    covered = lambda starts: F.aggregate(
        F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    count = lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        bind(bind(placed(hashes), repeats), covered)
    )
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(bind(bind(hashed(words), of_window), count))


def measures(docs: DataFrame, keyed: bool = False) -> DataFrame:
    """doc_id, source and the measures of each row of `docs` (doc_id, text, source); a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = [text_key(F.col("text")).alias("text_key")] if keyed else []
    of_words = bind(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    of_lines = bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = (F.length(text) - F.length(F.regexp_replace(text, SYMBOL, ""))).cast("long")
    return (
        pick(docs, "doc_id", "text", "source")
        .select("doc_id", "source", *keys, of_words.alias("words"), of_lines.alias("lines"), symbols.alias("n_symbols"))
        .select("doc_id", "source", *(["text_key"] if keyed else []), "words.*", "n_symbols", "lines.*")
    )


def with_failures(measured: DataFrame) -> DataFrame:
    """`measured` with base_failed (too short or repetitive) and failed (that, or too many symbols or repeated lines)."""
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    failed = (
        base
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_DUP_LINE_SHARE * F.col("n_lines"))
    )
    return measured.withColumns({"base_failed": base, "failed": failed})


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Prior (mean failure rate, weight in documents) fitted by moments to (documents, failures) of all hosts.

    The spread between hosts beyond chance sets the weight. Without any such spread, as
    with one host, it is infinite: then nothing but chance tells the hosts apart.
    """
    rate = F.col("failures") / F.col("documents")
    mean = hosts.agg(F.sum("failures") / F.sum("documents")).first()[0] or 0.0
    chance = F.lit(mean * (1 - mean)) / F.col("documents")
    spread = hosts.agg(F.avg((rate - mean) * (rate - mean) - chance)).first()[0] or 0.0
    return mean, max(1.0, mean * (1 - mean) / spread - 1) if spread > 0 else math.inf


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """(host, documents, failures, failure_rate, host_rejected) for each source; null is a source of its own."""
    hosts = materialize(
        failures.groupBy(F.col("source").alias("host")).agg(
            F.count(F.lit(1)).alias("documents"), F.count_if("failed").alias("failures")
        )
    )
    mean, weight = beta_prior(hosts)
    own_share = F.col("documents") / (F.col("documents") + F.lit(weight))
    rate = mean + own_share * (F.col("failures") / F.col("documents") - mean)
    return hosts.withColumn("failure_rate", rate).withColumn("host_rejected", rate > max_rate)


def judge_documents(docs: DataFrame, max_host_failure_rate: float = MAX_HOST_FAILURE_RATE, keyed: bool = False) -> DataFrame:
    """Measures and verdict for each row of `docs` (doc_id, text, source).

    kept is false if the document fails a rule itself or its host's shrunk failure rate is
    above `max_host_failure_rate`. Repeated rows are judged and counted one by one. `keyed`
    adds text_key, for rows that share an id.
    """
    judged = materialize(with_failures(measures(docs, keyed)))
    hosts = checked_broadcast(host_verdicts(judged, max_host_failure_rate).select("host", "failure_rate", "host_rejected"))
    return (
        judged.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
        .withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))
        .drop("host")
    )
