"""Mixing a corpus to target weights by iterative proportional fitting.

Token counts by source, language and topic are raked to target marginals.
The fitted share of each cell is the probability with which its documents
are sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from netpulse.llm.tables import hash_fraction, map_arrow, read_table, stored
from netpulse.llm.words import shingle_hashes, word_hashes
from netpulse.session import run_dir

#: Share of all tokens that the sample should have.
KEEP_SHARE = 0.7
#: Targets are the natural shares to this power: 1 keeps them, 0 levels them.
FLATTEN = {"source": 0.5, "lang": 0.8, "topic": 0.0}
ROUNDS = 200
#: So many combinations of categories are raked on the driver; more stay in Spark.
CELLS = 100_000


def describe(text: str | None) -> tuple[int, int]:
    """Words of a text, and its topic: a 3-bit SimHash of its three-word shingles.

    Texts that share most of their wording share the topic.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    found = shingle_hashes(words, 3)
    ones = [2 * int((found >> np.uint64(bit) & np.uint64(1)).sum()) > len(found) for bit in (60, 61, 62)]
    return len(words), sum(one << k for k, one in enumerate(ones))


def with_topics(docs: DataFrame, tokens: str = "tokens", topic: str = "topic") -> DataFrame:
    """``docs`` with its word count and topic, from whole texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([describe(text.as_py()) for text in batch["text"]], dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0]), pa.array(found[:, 1])], [*batch.schema.names, tokens, topic])

    return map_arrow(docs, measure, StructType([*docs.schema.fields, StructField(tokens, LongType()), StructField(topic, LongType())]))


def rake(tokens: np.ndarray, axes: list[np.ndarray], targets: list[np.ndarray], keep_share: float, rounds: int = ROUNDS) -> np.ndarray:
    """A sampling probability for each cell, so that marginals meet their targets.

    ``axes`` has each cell's category on each marginal, ``targets`` the wanted
    shares. Probabilities stop at 1; where that makes targets unreachable, the
    result is the closest that the last rounds settled on.
    """
    probability = np.full(len(tokens), keep_share)
    wanted = keep_share * tokens.sum()
    for _ in range(rounds):
        before = probability.copy()
        for axis, target in zip(axes, targets, strict=True):
            now = np.bincount(axis, tokens * probability, minlength=len(target))
            probability = np.minimum(1.0, probability * (wanted * target / np.maximum(now, 1e-12))[axis])
        if np.abs(probability - before).max() < 1e-9:
            break
    return probability


def rake_in_spark(cells: DataFrame, names: list[str], flatten: dict[str, float], keep_share: float, rounds: int = ROUNDS) -> DataFrame:
    """What ``rake`` does, by grouped sums, for any number of cells.

    ``cells`` has the columns ``names`` and ``tokens``; added is ``probability``.
    """
    wanted = keep_share * cells.agg(F.sum("tokens")).first()[0]
    targets = {}
    for name in names:
        shares = cells.groupBy(name).agg(F.pow(F.sum("tokens") / F.lit(wanted), F.lit(flatten[name])).alias("target"))
        whole = shares.agg(F.sum("target")).first()[0]
        targets[name] = stored(shares.withColumn("target", F.col("target") * F.lit(wanted / whole)), f"targets-{name}")
    spark = cells.sparkSession
    fitted, last = cells.withColumn("probability", F.lit(float(keep_share))), None
    for _ in range(rounds):
        fitted = fitted.withColumn("before", F.col("probability"))
        for name in names:
            now = fitted.groupBy(name).agg(F.greatest(F.sum(F.col("tokens") * F.col("probability")), F.lit(1e-12)).alias("now"))
            factors = now.join(targets[name], name).select(name, (F.col("target") / F.col("now")).alias("factor"))
            raked = F.least(F.lit(1.0), F.col("probability") * F.col("factor"))
            step = fitted.join(factors, name).select(*names, "tokens", "before", raked.alias("probability"))
            path = run_dir(spark, "raked")
            step.write.parquet(path)
            fitted = spark.read.schema(step.schema).parquet(path)
            if last:  # the table of the step before, which nothing reads any more
                old = spark._jvm.org.apache.hadoop.fs.Path(last)
                old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
            last = path
        if fitted.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] < 1e-9:
            break
    return fitted.select(*names, "probability")


def sampling_rates(described: DataFrame, columns: dict[str, str], tokens: str, keep_share: float = KEEP_SHARE, flatten: dict[str, float] | None = None, most: int = CELLS) -> DataFrame:
    """The fitted probability of every combination of categories that has tokens.

    ``columns`` maps each marginal to its column. Every category has its own
    target. The driver sees at most ``most`` combinations; if there are more,
    they are raked in Spark, with the same result.
    """
    flatten = flatten or FLATTEN
    spark = described.sparkSession
    names = list(columns)
    cells = described.groupBy(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in columns.items()]).agg(F.sum(tokens).alias("tokens"))
    cells = stored(cells.where("tokens > 0"), "cells")
    if cells.count() > most:
        return rake_in_spark(cells, names, flatten, keep_share)
    rows = cells.orderBy(*names).collect()
    schema = ", ".join(f"{n} string" for n in names) + ", probability double"
    if not rows:
        return spark.createDataFrame([], schema)
    amount = np.array([r["tokens"] for r in rows], dtype=np.float64)
    axes, targets = [], []
    for name in names:
        axis = np.unique([r[name] for r in rows], return_inverse=True)[1]
        share = (np.bincount(axis, amount) / amount.sum()) ** flatten[name]
        axes.append(axis)
        targets.append(share / share.sum())
    fitted = rake(amount, axes, targets, keep_share)
    return F.broadcast(spark.createDataFrame([(*[r[n] for n in names], float(p)) for r, p in zip(rows, fitted, strict=True)], schema))


def mix_documents(docs: DataFrame, keep_share: float = KEEP_SHARE, most: int = CELLS) -> DataFrame:
    """All rows and columns of ``docs`` as the struct ``doc``, with their sampling decision.

    Adds ``tokens``, ``topic``, ``probability`` and ``sampled``. Documents
    without a word weigh nothing and are always sampled, as is everything
    when the corpus has no word. A null source or language is a category of
    its own. Rows with equal ``doc_id`` are sampled alike, and so are those
    without one that have equal texts.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    described = with_topics(whole).drop("text")
    columns = {"source": "doc.source", "lang": "doc.lang", "topic": "topic"}
    thin = with_topics(docs.select("source", "lang", "text")).select(F.struct("source", "lang").alias("doc"), "topic", "tokens")
    rates = sampling_rates(thin, columns, "tokens", keep_share, most=most)
    for name, column in columns.items():
        described = described.withColumn(f"in_{name}", F.coalesce(F.col(column).cast("string"), F.lit("")))
    joined = described.join(rates.select(*[F.col(name).alias(f"in_{name}") for name in columns], "probability"), [f"in_{name}" for name in columns], "left")
    probability = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(1.0))).otherwise(1.0)
    drawn = hash_fraction(F.coalesce("doc.doc_id", F.xxhash64("doc.text")), 7)
    return joined.select("doc", "tokens", "topic", probability.alias("probability")).withColumn("sampled", drawn < F.col("probability"))


def sample_to_targets(docs: DataFrame, keep_share: float = KEEP_SHARE) -> DataFrame:
    """The sampled documents, with the columns of ``docs``."""
    return mix_documents(docs, keep_share).where("sampled").select("doc.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its marginals, sampling probability and whether it is in the mixture."""
    docs = read_table(spark, data_dir, "documents")
    return mix_documents(docs).select("doc.doc_id", "doc.source", "doc.lang", "topic", "tokens", "probability", "sampled")
