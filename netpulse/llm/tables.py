"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.session import run_dir, ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; a file or a folder of part files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Several later steps read the copy, and a lost executor costs a re-read
    instead of the whole plan.
    """
    path = f"{run_dir(df.sparkSession, name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def hash_fraction(key: Column, seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) for each key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) / F.lit(float(1 << 40))


def held_out(key: Column) -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0


#: Words of a membership bitmap, 64 bits each: 2 MB, however many values it stands for.
BITMAP_WORDS = 1 << 18


def likely_among(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``df`` without most of the rows whose ``column`` is not in the one column of ``values``.

    Comes before a join that would shuffle all of ``df`` to keep a small part.
    Every row with a match stays, and so do some without. What is broadcast is
    a bitmap of hashes with a fixed size.
    """
    def word(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(BITMAP_WORDS)).cast("int")

    def bit(c: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(F.xxhash64(c), 40).bitwiseAND(F.lit(63)).cast("int"))

    value = F.col(values.columns[0])
    bitmap = values.groupBy(word(value).alias("_word")).agg(F.bit_or(bit(value)).alias("_bits"))
    joined = df.withColumn("_word", word(F.col(column))).join(F.broadcast(bitmap), "_word")
    return joined.where(F.col("_bits").bitwiseAND(bit(F.col(column))) != 0).select(*df.columns)
