"""Near-duplicate documents by a multi-index join of MinHash signatures.

A signature is 80 MinHash values of one byte each. It is split into chunks,
and a key is made from each chunk with each single byte left out. Two
signatures that differ in fewer than twice as many bytes as there are chunks
have, by the pigeonhole principle, a chunk with at most one difference, and
so share a key. Documents that share keys form families; inside a family,
links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from netpulse.llm.components import connected_components
from netpulse.llm.tables import likely_among, map_arrow, read_table, stored
from netpulse.llm.words import mix, shingle_hashes, word_hashes

SIGNATURE_BYTES = 80
#: Chance, at most, that a pair right at the threshold shares no key.
MISSED = 1e-5
#: A family with more shingles than this is compared block by block.
BLOCK_SHINGLES = 500_000
#: What tells shingle sets apart.
SET = ["n_shingles", "set_a", "set_b"]

_random = np.random.default_rng(99)
_FACTORS = _random.integers(1, 1 << 63, (SIGNATURE_BYTES, 1), dtype=np.uint64) | np.uint64(1)
_OFFSETS = _random.integers(1, 1 << 63, (SIGNATURE_BYTES, 1), dtype=np.uint64)


def chunk_bounds(similarity: float) -> list[tuple[int, int]]:
    """First and last byte of each chunk; the fewest chunks that miss rarely enough."""
    for n in range(1, SIGNATURE_BYTES // 2 + 1):
        cuts = np.linspace(0, SIGNATURE_BYTES, n + 1).astype(int).tolist()
        widths = np.diff(cuts)
        hit = similarity**widths + widths * (1 - similarity) * similarity ** (widths - 1)
        if np.prod(1 - hit) <= MISSED:
            return list(zip(cuts[:-1], cuts[1:], strict=True))
    raise ValueError(f"a similarity of {similarity} is too low for signatures of {SIGNATURE_BYTES} bytes")


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode("utf-8", "surrogatepass")), size))


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the least of 80 differently permuted hashes each."""
    least = np.full(SIGNATURE_BYTES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[start : start + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return (mix(least) >> np.uint64(56)).astype(np.uint8).tobytes()


def set_hashes(shingles: np.ndarray) -> tuple[int, int, int]:
    """The size of a set and two hashes of all of it."""
    return len(shingles), int(shingles.sum().view(np.int64)), int(mix(shingles).sum().view(np.int64))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, two hashes of the whole set, and the signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), size)
                rows.append((*set_hashes(found), signature(found)))
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            arrays = [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *arrays], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return map_arrow(docs.select("doc_id", "text"), sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def with_set_hashes(docs: DataFrame, size: int) -> DataFrame:
    """All rows of ``docs`` as the struct ``doc``, with the size and two hashes of their shingle sets."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([set_hashes(shingle_set(text.as_py(), size)) for text in batch["text"]], dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch["doc"], *[pa.array(x) for x in found.T.copy()]], ["doc", *SET])

    return map_arrow(whole, measure, StructType([whole.schema["doc"], *[StructField(name, LongType()) for name in SET]]))


def chunk_keys(column: str, similarity: float) -> Column:
    """Every chunk of the signature with each single byte left out, hashed."""
    whole = F.col(column)
    return F.array(
        *[
            F.xxhash64(F.lit(at), F.substring(whole, start + 1, at - start), F.substring(whole, at + 2, end - at - 1))
            for start, end in chunk_bounds(similarity)
            for at in range(start, end)
        ]
    )


def linked_trees(sets: list[np.ndarray], per_cent: int) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the graph that links similar sets.

    Each set is taken up once and compared at a stroke with all that no tree
    has reached yet, so a large group of copies never becomes a list of pairs.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    marked = np.zeros(int(codes.max()) + 1, dtype=bool)
    left = np.arange(len(sets))
    flat, packed = codes, left
    free = np.ones(len(sets), dtype=bool)
    edges = []
    for root in range(len(sets)):
        if not free[root]:
            continue
        free[root] = False
        todo = [root]
        while todo:
            one = todo.pop()
            left = packed[free[packed]]
            if not len(left):
                return edges
            if 2 * len(left) < len(packed):
                flat, packed = np.concatenate([codes[ends[k] - sizes[k] : ends[k]] for k in left]), left
            own = codes[ends[one] - sizes[one] : ends[one]]
            marked[own] = True
            starts = np.concatenate(([0], np.cumsum(sizes[packed])[:-1]))
            shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[own] = False
            near = packed[free[packed] & (100 * shared >= per_cent * (sizes[packed] + sizes[one] - shared))]
            free[near] = False
            todo += near.tolist()
            edges += [(one, k) for k in near.tolist()]
    return edges


def judged_rows(docs: DataFrame, shingle_size: int, per_cent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """What ``near_duplicate_groups`` finds, and the hashes of each row's shingle set."""
    base = stored(signatures(docs, shingle_size), "signatures")
    same_set = ["set_a", "set_b"]
    firsts = base.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("doc"), F.min("n_shingles").alias("size"), F.first("signature").alias("signature")
    )
    firsts = stored(firsts.where("doc is not null"), "distinct-sets")

    keyed = firsts.select("doc", F.explode(chunk_keys("signature", per_cent / 100)).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    shared = stored(shared.select("key", "first"), "shared-keys")
    hints = likely_among(keyed, "key", shared.select("key")).join(shared, "key").where("doc > first").select(F.col("first").alias("a"), F.col("doc").alias("b"))
    families = connected_components(hints.distinct()).withColumnRenamed("node", "doc").join(firsts.select("doc", "size"), "doc")
    families = stored(families.withColumnRenamed("component", "family"), "families")

    blocks = families.groupBy("family").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    placed = families.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("block", k).alias("i"), F.greatest("block", k).alias("j")))
    tasks = placed.select("doc", "family", F.explode(others).alias("pair"))
    texts = likely_among(docs.select(F.col("doc_id").alias("doc"), "text"), "doc", families.select("doc"))

    def confirm(table: pa.Table) -> pa.Table:
        ids = table["doc"].to_numpy()
        sets = [shingle_set(text.as_py(), shingle_size) for text in table["text"]]
        some = [k for k, s in enumerate(sets) if len(s)]
        edges = linked_trees([sets[k] for k in some], per_cent) if len(some) > 1 else []
        ends = ids[np.array(some, dtype=int)[np.array(edges, dtype=int).reshape(-1, 2)]] if edges else np.empty((0, 2), dtype=np.int64)
        return pa.table({"a": pa.array(ends[:, 0], pa.int64()), "b": pa.array(ends[:, 1], pa.int64())})

    links = texts.join(tasks, "doc").groupBy("family", "pair").applyInArrow(confirm, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "doc")
    component = firsts.join(groups, "doc", "left").select(*same_set, F.coalesce("component", "doc").alias("component"))
    found = base.drop("signature").join(component, same_set, "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", *SET, component_id.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 5, per_cent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle_size``-word shingles
    have a Jaccard similarity of at least ``per_cent`` / 100. ``component_id``
    is the smallest ``doc_id`` that links lead to; only that document is
    ``kept``. A shorter text is one shingle; a null text or one without words
    has none and is linked with nothing. Repeated rows are judged alike, and
    a null ``doc_id`` is kept unless a copy has an id. Other columns are ignored.
    """
    return judged_rows(docs, shingle_size, per_cent, block_shingles).drop("set_a", "set_b")


def drop_near_duplicates(docs: DataFrame, shingle_size: int = 5, per_cent: int = 80) -> DataFrame:
    """The documents that stay, one of each group of near copies, with all columns.

    Of repeated rows, those with equal ``doc_id`` and shingles, one stays. Rows
    with neither an id nor a word all stay.
    """
    judged = stored(judged_rows(docs, shingle_size, per_cent), "judged")
    ids = judged.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept"))
    ids = stored(ids.where("n > 1 or not kept or _id is null"), "judged-ids")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))  # its column names may be any
    known, same_id = rows.where("doc.doc_id is not null"), F.col("doc.doc_id") == F.col("_id")
    single = known.join(ids.select("_id"), same_id, "left_anti").select("doc.*")
    repeated = ids.where("n > 1 or _id is null").select("_id")
    if repeated.isEmpty():
        return single
    again = known.join(repeated, same_id, "left_semi").unionByName(rows.where("doc.doc_id is null"))
    again = stored(with_set_hashes(again.select("doc.*"), shingle_size), "repeated")
    wordless = F.col("doc.doc_id").isNull() & (F.col("n_shingles") == 0)
    one = again.where(~wordless).groupBy(F.col("doc.doc_id").alias("_id"), *SET).agg(F.first("doc").alias("doc"))
    stay = judged.where("kept").select(F.col("doc_id").alias("_kept"), *SET).distinct()
    one = one.alias("o").join(stay.alias("s"), F.expr("o._id <=> s._kept and o.n_shingles = s.n_shingles and o.set_a = s.set_a and o.set_b = s.set_b"), "left_semi")
    return single.unionByName(one.select("doc.*")).unionByName(again.where(wordless).select("doc.*"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, similarity 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_size=3, per_cent=85)
