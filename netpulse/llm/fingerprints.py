"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their number. Each of the fingerprint's
samples draws, for every word, two gamma variates and a uniform shift from a
hash of the word alone, and picks the word with the least value. Two texts
pick the same with a probability equal to their generalised Jaccard
similarity: the sum of smaller weights over the sum of larger ones.
Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
#: Samples that one pass over a word draws; more would outgrow what the JVM compiles.
DRAWN_AT_ONCE = 8


def words(text: Column) -> Column:
    """The blank-separated words of a text in lower case; blanks leave empty strings."""
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.split(F.lower(text), " ")


def _uniform(bits: Column) -> Column:
    """A number between 0 and 1, never either, from 32 random bits."""
    return (bits.cast("double") + 0.5) * 2.0**-32


def _gamma(drawn: str) -> Column:
    """A Gamma(2, 1) variate from 64 random bits: the sum of two exponential ones."""
    low = F.col(drawn).bitwiseAND(F.lit((1 << 32) - 1))
    return -F.ln(_uniform(F.shiftrightunsigned(drawn, 32)) * _uniform(low))


def _candidate(weight: str, j: int) -> Column:
    """What a word offers for sample ``j``: its value in the high bits, its sign in the low 16."""
    r, log_c, drawn = F.col(f"r_{j}"), F.col(f"log_c_{j}"), F.col(f"rest_{j}")
    shift = F.shiftrightunsigned(drawn, 16).cast("double") * 2.0**-48
    level = F.floor(F.col(weight) / r + shift)
    value = log_c - r * (level - shift + 1.0)
    sign = (drawn.bitwiseAND(F.lit(0xFFFF)) + level * 40503).bitwiseAND(F.lit(0xFFFF))
    return F.shiftleft(((value + 128.0) * float(1 << 38)).cast("long"), 16).bitwiseOR(sign)


def word_counts(df: DataFrame, keys: list[str], texts: int) -> DataFrame:
    """``keys``, ``term`` (a word's hash) and ``n_0``, ``n_1`` ...: how often a row has it in ``text_0``, ``text_1`` ...

    Each row is counted by itself, in sorted arrays: grouping all words would
    hold those of every text of a task at once.
    """
    each = range(texts)
    hashes = [F.coalesce(F.transform(F.array_remove(words(F.col(f"text_{k}")), ""), lambda w: F.xxhash64(w)), F.array().cast("array<long>")) for k in each]
    hashed = df.select(*keys, *[x.alias(f"hashes_{k}") for k, x in enumerate(hashes)])
    distinct = hashed.withColumn("terms", F.sort_array(F.array_distinct(F.concat(*[f"hashes_{k}" for k in each]))))
    # With each term added once, every text has one run of equal hashes for each term, in the same order.
    runs = distinct.select(*keys, "terms", *[F.sort_array(F.concat(f"hashes_{k}", "terms")).alias(f"runs_{k}") for k in each])

    def ends(run: Column) -> Column:
        return F.filter(F.sequence(F.lit(1), F.size(run)), lambda i: ~F.get(run, i).eqNullSafe(F.get(run, i - 1)))

    ended = runs.select(*keys, "terms", *[ends(F.col(f"runs_{k}")).alias(f"ends_{k}") for k in each])
    # The outer form: for the plain one, Spark adds a filter that works out the terms a second time.
    placed = ended.select(*keys, *[f"ends_{k}" for k in each], F.posexplode_outer("terms").alias("place", "term")).where("term is not null")
    place = F.col("place")
    counts = [F.get(f"ends_{k}", place) - F.coalesce(F.get(f"ends_{k}", place - 1), F.lit(0)) - 1 for k in each]
    return placed.select(*keys, "term", *[n.alias(f"n_{k}") for k, n in enumerate(counts)])


def fingerprint_texts(df: DataFrame, keys: list[str], texts: list[str], samples: int = SAMPLES, unique_keys: bool = False) -> DataFrame:
    """``keys`` and, for each column of ``texts``, its fingerprint as an array of numbers.

    Rows with equal keys count as one text. A null text and one without words
    have the fingerprint null. If ``df`` is already partitioned by some of the
    keys, nothing is shuffled again. ``unique_keys`` says that no two rows have
    equal keys; their words then need not be gathered, which saves most memory.
    """
    names, keys = keys, [f"_key_{k}" for k in range(len(keys))]
    renamed = [F.col(name).alias(key) for name, key in zip(names, keys, strict=True)]
    counts = [f"n_{k}" for k in range(len(texts))]
    terms = word_counts(df.select(*renamed, *[F.col(t).alias(f"text_{k}") for k, t in enumerate(texts)]), keys, len(texts))
    if not unique_keys:
        terms = terms.groupBy(*keys, "term").agg(*[F.sum(n).alias(n) for n in counts])
    weighted = terms.select(*keys, "term", *[F.when(F.col(n) > 0, F.ln(n)).alias(f"weight_{k}") for k, n in enumerate(counts)])
    rounds = weighted.withColumn("round", F.explode(F.lit(list(range(0, samples, DRAWN_AT_ONCE)))))
    each = range(DRAWN_AT_ONCE)
    drawn = rounds.select("*", *[F.xxhash64("round", F.lit(j), "term").alias(f"for_r_{j}") for j in each])
    drawn = drawn.select("*", *[F.xxhash64(f"for_r_{j}").alias(f"for_c_{j}") for j in each])
    variates = drawn.select(
        *keys, "round", *[f"weight_{k}" for k in range(len(texts))],
        *[x for j in each for x in (_gamma(f"for_r_{j}").alias(f"r_{j}"), F.ln(_gamma(f"for_c_{j}")).alias(f"log_c_{j}"), F.xxhash64(f"for_c_{j}").alias(f"rest_{j}"))],
    )
    least = variates.groupBy(*keys, "round").agg(*[F.min(_candidate(f"weight_{k}", j)).alias(f"s_{k}_{j}") for k in range(len(texts)) for j in each])

    def signs(k: int) -> Column:
        return F.array(*[F.col(f"s_{k}_{j}").bitwiseAND(F.lit(0xFFFF)).cast("int") for j in range(DRAWN_AT_ONCE)])

    parts = least.groupBy(*keys).agg(*[F.sort_array(F.collect_list(F.when(F.col(f"s_{k}_0").isNotNull(), F.struct("round", signs(k).alias("signs"))))).alias(f"_text_{k}") for k in range(len(texts))])
    back = [F.col(key).alias(name) for name, key in zip(names, keys, strict=True)]
    return parts.select(*back, *[F.when(F.size(f"_text_{k}") > 0, F.flatten(F.col(f"_text_{k}")["signs"])).alias(t) for k, t in enumerate(texts)])


def likeness(a: Column, b: Column) -> Column:
    """The share of samples that agree; two texts without words are alike."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)
    return F.when(a.isNotNull() & b.isNotNull(), agree).when(a.isNull() & b.isNull(), 1.0).otherwise(0.0)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, four for each sample; empty without words."""
    return F.coalesce(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 4, "0")), ""), F.lit(""))
