"""Similarity join of documents by a blocked product of their n-gram incidence.

Documents are rows and word n-grams columns of a sparse matrix; the product of
two rows is their overlap. Every step below rests on bounds that follow from
the sizes of two sets with a given Jaccard similarity, and none loses a link:

- With the columns in one common order, rare n-grams first, two linked rows
  share a column within the first few of each. Only these few are kept.
- Rows that meet in such a column are compared by how many n-grams each has in
  groups of columns. Rows with too little room for an overlap are no hint.
- Rows that hints connect form a family. Inside it, overlaps are added up
  block of columns by block of columns, and a row is discarded once what is
  left cannot bring it to the overlap that the two sizes call for.

Links are returned as trees, so a group of near copies never becomes a list of
all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.components import connected_components
from netpulse.llm.near_dedup import set_hashes, shingle_set
from netpulse.llm.tables import likely_among, map_arrow, read_table, stored

#: Groups of columns in the profile of a short row; a longer one has a group for at most 16 n-grams.
LEAST_GROUPS = 64
#: An n-gram in this many distinct sets comes after the rarer ones.
FREQUENT = 16
#: Bits of the table that marks frequent n-grams: 16 MB, whatever the size of the corpus.
MARK_BITS = 27
#: N-grams counted in one task, and rows and n-grams compared in one.
COUNTED = 1 << 23
BLOCK_ROWS = 1024
BLOCK_NGRAMS = 500_000
#: Blocks of columns in a product.
COLUMN_BLOCKS = 8


def profile(ngrams: np.ndarray) -> bytes:
    """How many n-grams a set has in each group of columns; 255 stands for more, too.

    Twice as many groups are the same ones, each split in two.
    """
    groups = max(LEAST_GROUPS, 1 << (len(ngrams) // 16).bit_length())
    return np.minimum(np.bincount((ngrams & np.uint64(groups - 1)).astype(np.int64), minlength=groups), 255).astype(np.uint8).tobytes()


def ngram_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, two hashes of the whole set, and its ``profile``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), size) for text in batch["text"]]
            hashes = np.array([set_hashes(s) for s in sets], dtype=np.int64).reshape(-1, 3).T
            columns = [batch["doc_id"].cast(pa.int64()), *map(pa.array, hashes.copy()), pa.array([profile(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "profile"])

    return map_arrow(docs.select("doc_id", "text"), measure, "doc_id long, n_shingles long, set_a long, set_b long, profile binary")


def mark_frequent(texts: DataFrame, size: int, total: int) -> np.ndarray:
    """A table of bits, by the leading bits of an n-gram's hash: set for n-grams in many documents.

    All n-grams are counted. Hashes travel as packed 32-bit numbers, counted
    within each batch of documents first, so one found everywhere loads no
    task. If the frequent n-grams would fill more than an eighth of the table,
    only the most frequent are marked; the order they set is a matter of
    speed, never of results.
    """
    split = min(MARK_BITS - 6, max(4, int(total // COUNTED).bit_length()))  # tasks, as a power of two
    shift, room = np.uint64(64 - split), 1 << (MARK_BITS - split)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), size) for text in batch["text"]]
            ngrams, times = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
            cuts = np.searchsorted(ngrams >> shift, np.arange((1 << split) + 1, dtype=np.uint64))
            codes = (ngrams << np.uint64(split) >> np.uint64(32)).astype(np.uint32)
            rows = []
            for part, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                often = times[start:end] > 1
                rows.append((part, codes[start:end][~often].tobytes(), codes[start:end][often].tobytes(), times[start:end][often].astype(np.uint32).tobytes()))
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["part", "once", "often", "times"])

    def mark(table: pa.Table) -> pa.Table:
        once, often, times = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=np.uint32) for c in ("once", "often", "times"))
        codes, places = np.unique(np.concatenate((once, often)), return_inverse=True)
        found = np.bincount(places, weights=np.concatenate((np.ones(len(once)), times)), minlength=len(codes))
        least = FREQUENT
        if (found >= least).sum() > room // 8:
            least = np.partition(found, len(found) - room // 8)[len(found) - room // 8] + 1
        bits = np.zeros(room, dtype=bool)
        bits[codes[found >= least] >> np.uint32(32 - (MARK_BITS - split))] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    counted = map_arrow(texts.select("text"), count, "part int, once binary, often binary, times binary")
    marked = counted.groupBy("part").applyInArrow(mark, "part int, bits binary").collect()
    table = np.zeros((1 << split, room // 8), dtype=np.uint8)
    for row in marked:
        table[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.ravel()


def leading_columns(texts: DataFrame, size: int, per_cent: int, marks: np.ndarray) -> DataFrame:
    """``doc`` and ``column`` for the n-grams of which any linked document shares at least one."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, counts = [np.empty(0, np.uint64)], []
            for text in batch["text"]:
                ngrams = shingle_set(text.as_py(), size)
                place = ngrams >> np.uint64(64 - MARK_BITS)
                frequent = (shared.value[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1
                # A linked set shares per_cent of this one at least, so all but that many, and one more.
                needed = len(ngrams) + (-per_cent * len(ngrams)) // 100 + 1 if len(ngrams) else 0
                columns.append(np.concatenate((ngrams[~frequent], ngrams[frequent]))[:needed])
                counts.append(needed)
            docs = np.repeat(batch["doc"].to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(np.concatenate(columns).view(np.int64))], ["doc", "column"])

    return map_arrow(texts.select("doc", "text"), lead, "doc long, column long")


def spanning_trees(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges of trees that span the groups of linked rows.

    ``near(row, others)`` returns those of ``others`` that are linked with
    ``row``. Rows that a tree has reached are never compared with one another.
    """
    left = np.arange(count)
    edges: list[tuple[int, int]] = []
    todo: list[int] = []
    while len(left) or todo:
        if not todo:
            todo.append(int(left[0]))
            left = left[1:]
        row = todo.pop()
        if not len(left):
            break
        reached = near(row, left)
        if len(reached):
            left = left[~np.isin(left, reached, assume_unique=True)]
            todo += reached.tolist()
            edges += [(row, other) for other in reached.tolist()]
    return edges


def hinted(sizes: np.ndarray, profiles: list[bytes], per_cent: int) -> list[tuple[int, int]]:
    """Trees over the rows whose profiles leave room for the overlap of a link."""
    groups = np.array([len(p) for p in profiles])
    tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def table(width: int) -> tuple[np.ndarray, np.ndarray]:
        """Profiles with so many groups, or folded from twice as many, and where each row's is."""
        if width not in tables:
            places, parts = np.zeros(len(groups), dtype=int), []
            for fold in (1, 2):
                rows = np.flatnonzero(groups == fold * width)
                places[rows] = sum(map(len, parts)) + np.arange(len(rows))
                counts = np.frombuffer(b"".join([profiles[k] for k in rows]), dtype=np.uint8).astype(np.int16)
                parts.append(counts.reshape(len(rows), fold, width).sum(axis=1, dtype=np.int16))
            tables[width] = places, np.concatenate(parts)
        return tables[width]

    def near(row: int, others: np.ndarray) -> np.ndarray:
        both = sizes[others] + sizes[row]
        others = others[(100 + per_cent) * np.minimum(sizes[others], sizes[row]) >= per_cent * both]
        found = [others[:0]]
        shared = np.minimum(groups[others], groups[row])
        for width in np.unique(shared).tolist():
            some = others[shared == width]
            places, counts = table(width)
            both = sizes[some] + sizes[row]
            apart = np.abs(counts[places[some]] - counts[places[row]]).sum(axis=1)  # at most the n-grams that only one has
            found.append(some[(100 + per_cent) * (both - apart) >= 2 * per_cent * both])
        return np.concatenate(found)

    return spanning_trees(len(sizes), near)


class Incidence:
    """A sparse matrix of sets by n-grams, in blocks of columns."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        flat = np.concatenate(sets)
        columns, self.columns = np.unique(flat, return_inverse=True)
        self.marked = np.zeros(len(columns), dtype=bool)
        # A row's columns are in order, so each block of columns is one run of them.
        cuts = np.linspace(0, len(columns), COLUMN_BLOCKS + 1).astype(int)[1:-1]
        starts = np.cumsum(self.sizes) - self.sizes
        inner = [start + np.searchsorted(self.columns[start : start + n], cuts) for start, n in zip(starts, self.sizes, strict=True)]
        self.bounds = np.column_stack((starts, np.array(inner).reshape(len(sets), -1), starts + self.sizes))

    def linked(self, row: int, others: np.ndarray, per_cent: int) -> np.ndarray:
        """Those of ``others`` with a similarity to ``row`` of at least ``per_cent`` / 100."""
        own = self.columns[self.bounds[row, 0] : self.bounds[row, -1]]
        both = self.sizes[others] + self.sizes[row]
        needed = -(-per_cent * both // (100 + per_cent))
        fits = np.minimum(self.sizes[others], self.sizes[row]) >= needed
        others, needed = others[fits], needed[fits]
        overlap = np.zeros(len(others), dtype=np.int64)
        self.marked[own] = True
        for block in range(self.bounds.shape[1] - 1):
            starts, ends = self.bounds[others, block], self.bounds[others, block + 1]
            upto = np.cumsum(ends - starts)
            cells = np.repeat(ends - upto, ends - starts) + np.arange(upto[-1] if len(upto) else 0)
            hits = np.concatenate(([0], np.cumsum(self.marked[self.columns[cells]])))
            overlap += hits[upto] - hits[upto - (ends - starts)]
            left = np.minimum(self.bounds[others, -1] - ends, self.bounds[row, -1] - self.bounds[row, block + 1])
            stay = overlap + left >= needed
            others, needed, overlap = others[stay], needed[stay], overlap[stay]
        self.marked[own] = False
        return others


def document_families(firsts: DataFrame, columns: DataFrame, per_cent: int) -> DataFrame:
    """``doc`` and ``family`` for documents that may have a link; links never leave a family."""
    # Columns with the same documents say the same; one of them is enough.
    used = columns.groupBy("column").agg(F.count("*").alias("docs"), F.min("doc").alias("first"), F.sum(F.xxhash64("doc").cast("decimal(20)")).alias("who"))
    used = stored(used.where("docs > 1").groupBy("docs", "first", "who").agg(F.min("column").alias("column")).select("column", "docs"), "shared-columns")
    blocks = F.ceil(F.col("docs") / BLOCK_ROWS).cast("int")
    met = likely_among(columns, "column", used.select("column")).join(used, "column").join(firsts.select("doc", "size", "profile"), "doc")
    met = met.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j")))
    met = met.select("column", F.explode(pairs).alias("pair"), F.struct("doc", "size", "profile").alias("row"))
    # Two blocks of rows at most in a list.
    lists = met.groupBy("column", "pair").agg(F.collect_list("row").alias("rows")).select("rows.doc", "rows.size", "rows.profile")

    def hint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            docs, sizes, profiles = (batch[c].flatten() for c in ("doc", "size", "profile"))
            docs, sizes = docs.to_numpy(), sizes.to_numpy()
            profiles = profiles.to_pylist()
            ends = np.cumsum([0, *map(len, batch["doc"])])
            for start, end in zip(ends[:-1], ends[1:], strict=True):
                edges = np.array(hinted(sizes[start:end], profiles[start:end], per_cent), dtype=np.int64).reshape(-1, 2)
                found.append(docs[start + edges])
            a, b = np.concatenate([*found, np.empty((0, 2), np.int64)]).T.copy()
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return connected_components(map_arrow(lists, hint, "a long, b long")).toDF("doc", "family")


def similar_documents(docs: DataFrame, size: int = 5, per_cent: int = 80, block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets of ``size``-word n-grams have a
    Jaccard similarity of at least ``per_cent`` / 100. ``component_id`` is the
    smallest ``doc_id`` that links lead to. A shorter text is one n-gram; a
    null text or one without words has none and is linked with nothing.
    Repeated rows are judged alike. A row with a null ``doc_id`` gets the group
    of an equal text that has an id, else null. Other columns are ignored.
    """
    base = stored(ngram_sets(docs, size), "ngram-sets")
    same_set = ["set_a", "set_b"]
    firsts = base.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min("doc_id").alias("doc"), F.min("n_shingles").alias("size"), F.min("profile").alias("profile")
    )
    firsts = stored(firsts, "distinct-sets")
    total = firsts.agg(F.sum("size")).first()[0] or 0
    texts = likely_among(docs.select(F.col("doc_id").cast("long").alias("doc"), "text"), "doc", firsts.select("doc"))
    columns = stored(leading_columns(texts, size, per_cent, mark_frequent(texts, size, total)), "leading-columns")
    families = stored(document_families(firsts, columns, per_cent).join(firsts.select("doc", "size"), "doc"), "families")

    blocks = families.groupBy("family").agg(F.ceil(F.sum("size") / block_ngrams).cast("int").alias("blocks"))
    placed = families.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j")))
    tasks = placed.select("doc", "family", F.explode(pairs).alias("pair"))

    def multiply(table: pa.Table) -> pa.Table:
        ids = table["doc"].to_numpy()
        matrix = Incidence([shingle_set(text.as_py(), size) for text in table["text"]])
        edges = spanning_trees(len(ids), lambda row, others: matrix.linked(row, others, per_cent))
        ends = ids[np.array(edges, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": pa.array(ends[:, 0], pa.int64()), "b": pa.array(ends[:, 1], pa.int64())})

    own_texts = likely_among(texts, "doc", families.select("doc")).where(F.col("text").isNotNull())
    links = own_texts.join(tasks, "doc").groupBy("family", "pair").applyInArrow(multiply, "a long, b long")
    groups = connected_components(links).toDF("doc", "component")
    component = firsts.join(groups, "doc", "left").select(*same_set, F.coalesce("component", "doc").alias("component"))
    return base.join(component, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents among all: four-word n-grams, similarity 0.85."""
    return similar_documents(read_table(spark, data_dir, "documents"), size=4, per_cent=85)
