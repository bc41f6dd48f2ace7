"""Best-fit packing of tokenised documents into fixed-length sequences.

Documents and the gaps that sequences still have are kept as sorted runs of
equal size. Each superstep takes the next shorter document length, sweeps to
the successor gap (the smallest that fits), deals documents to gaps by rank,
and puts what remains of the gaps back into order. As documents of one length
are interchangeable, the sweeps need only their number: at most one count per
length reaches the driver, whatever the size of the corpus. Ranks, and the
places they lead to, are computed by Spark over all documents.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from netpulse.llm.tables import map_arrow, read_table, stored

CAPACITY = 4096
END_OF_TEXT = 1
#: Documents of one length are ranked in so many parts.
RANK_PARTS = 128
#: Encoded pieces of text a worker remembers, and text it encodes at a time.
CACHED_PIECES = 800_000
SLICE_CHARS = 1_500_000


class PieceEncoder:
    """Token ids of many texts, encoding each distinct piece of text once.

    Texts are cut at blanks and where a letter meets an ASCII character that is
    none, so a word has the same piece before a comma and alone. Right for
    tokenizers that drop white space and case and never join letters with
    other characters behind them. A text that holds one of the tokenizer's
    control strings is encoded whole. Known pieces are an Arrow column, which
    takes a tenth of the memory of a dictionary of strings.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.controls = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.pieces = pa.array([], pa.large_string())  # in the order of starts, sizes and uses
        self.flat = np.empty(0, dtype=np.uint32)
        self.starts = self.sizes = self.uses = np.empty(0, dtype=np.int64)

    @property
    def known(self) -> list[str]:
        """The pieces whose ids are remembered."""
        return self.pieces.to_pylist()

    def _forget_rare(self) -> None:
        """Drop the pieces that came up in one slice of text only."""
        kept = np.flatnonzero(self.uses > 1)
        self.pieces = self.pieces.take(pa.array(kept))
        self.flat = self.flat[gathered(self.starts[kept], self.sizes[kept])]
        self.sizes, self.uses = self.sizes[kept], np.ones(len(kept), dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _learn(self, pieces: pa.Array) -> None:
        """Encode ``pieces``, none of them known, and put their ids behind the others."""
        ids, sizes = [self.flat], [self.sizes]
        for start in range(0, len(pieces), 10_000):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces[start : start + 10_000].to_pylist(), add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32))
            sizes.append(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.flat, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.uses = np.append(self.uses, np.zeros(len(pieces), dtype=np.int64))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        column = pa.array(texts, pa.large_string())
        whole = np.flatnonzero(pc.match_substring_regex(column, self.controls).to_numpy(zero_copy_only=False)) if self.controls else []
        column = pc.replace_substring(pc.ascii_lower(column), "\n", " ")
        pieces = pc.split_pattern(pc.replace_substring_regex(column, r"([^\P{L}İ])([!-@\[-`{-~])", r"\1 \2"), " ")
        coded = pieces.flatten().dictionary_encode()
        if len(self.pieces) > CACHED_PIECES:
            self._forget_rare()
        found = pc.fill_null(pc.index_in(self.pieces, coded.dictionary), -1).to_numpy()  # hashes the shorter column
        seen = np.flatnonzero(found >= 0)
        places = np.full(len(coded.dictionary), -1)
        places[found[seen]] = seen
        new = places < 0
        if new.any():
            places[new] = np.arange(len(self.pieces), len(self.pieces) + new.sum())
            self._learn(coded.dictionary.filter(pa.array(new)))
        self.uses[places] += 1
        at = places[coded.indices.to_numpy()]
        found = self.flat[gathered(self.starts[at], self.sizes[at])]
        cuts = np.concatenate(([0], np.cumsum(self.sizes[at])))[pieces.offsets.to_numpy()]
        out = [found[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for k in whole:
            out[k] = np.array(self.tokenizer.encode(texts[k], add_special_tokens=False).ids, dtype=np.uint32)
        return out


def gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all items of runs that begin at ``starts``, run by run."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT, keep_ids: bool = False) -> DataFrame:
    """Every row's token ids and ``end_id``, cut where longer than ``capacity``.

    Per piece: ``doc_id``, ``piece`` from 0, ``start`` (ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and,
    if asked, ``ids``. A null text is an empty one: ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            start, lengths = 0, np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            while start < len(batch):
                before = int(lengths[start - 1]) if start else 0
                end = max(start + 1, int(np.searchsorted(lengths, before + SLICE_CHARS)))
                rows = batch.slice(start, end - start)
                out = []
                for doc, ids in zip(rows["doc_id"].to_pylist(), encoder.encode([t or "" for t in rows["text"].to_pylist()]), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    for k, at in enumerate(range(0, len(ids), capacity)):
                        part = ids[at : at + capacity]
                        out.append((doc, k, at, len(part), zlib.crc32(part.astype("<u4").tobytes()), part))
                *columns, parts = zip(*out, strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()], strict=True)]
                if keep_ids:
                    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids])
                start = end
                pa.default_memory_pool().release_unused()  # else a worker keeps what a slice took

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return map_arrow(docs.select("doc_id", "text"), cut, schema)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where documents of each length go, longest first, always into the smallest gap that fits.

    ``counts`` has the number of documents by length. Each entry of the plan
    is ``(length, first, last, each, sequence, offset)``: the documents of
    that length with ranks ``first`` to ``last`` - 1 go to ``sequence`` and
    the ones after it, ``each`` to a sequence, from ``offset`` on.
    """
    gaps = {}  # size of the gap: runs of sequences, as (first, number)
    sizes: list[int] = []
    plan = []
    opened = 0

    def put(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left // (capacity // length))
                put(capacity, opened, number)
                opened += number
                at = bisect_left(sizes, length)
            size = sizes[at]
            first, number = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            each = min(size // length, left)
            used = min(number, left // each)
            plan.append((length, rank, rank + used * each, each, first, capacity - size))
            rank, left = rank + used * each, left - used * each
            put(size - each * length, first, used)
            put(size, first + used, number - used)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """All columns of ``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, none longer than
    ``capacity``; it is read more than once, so pass a stored table. The
    pieces of a sequence follow one another without gaps from offset 0. Ties
    and repeated rows each get a place of their own.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int")
    dealt = pieces.withColumn("part", part)
    counts = stored(dealt.groupBy("length", "part").agg(F.count("*").alias("n")), "length-counts")
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit_plan(by_length, capacity), "size long, first long, last long, each long, sequence long, place long")

    before = F.sum("n").over(W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    starts = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("within", within).join(starts, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within"))
    here = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    beyond = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(plan), here)  # a few entries for each length at most
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(beyond / F.col("each"))).alias("sequence_id"),
        (F.col("place") + beyond % F.col("each") * F.col("length")).alias("offset"),
    )


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack ``docs``: :func:`token_pieces` with token ids and the place of each piece."""
    pieces = stored(token_pieces(docs, tokenizer_path or default_tokenizer(), capacity, keep_ids=True), "token-pieces")
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")
