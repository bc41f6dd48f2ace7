"""Archives, chat format, fingerprints, neighbours and packing on small built tables."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from netpulse.llm import chat, fingerprints, neighbours, packing, warc

PAGES = "page_id long, url string, html string, archive string"


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/b c\r\nX: 1", "é" * 600, "z"), (2, None, "é" * 600, "z"), (7, "http://x", "é" * 600, "z"), (3, "http://s", "short", None), (4, "http://s", "short", None), (5, "http://n", None, None), (6, "u", "\r\n\r\n<p>", None), (8, "u", "x" * 2_000_000, None)]
    folder = f"file://{tmp_path}"
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    found = {r["page_id"]: r for r in warc.read_archives(warc.archive_pages(pages, folder), folder).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        record = found[page_id]
        assert (record["payload_bytes"], record["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record["record_type"] == ("revisit" if page_id in (1, 2) else "response")
        assert record["refers_to"] == (7 if page_id in (1, 2) else None)
        assert record["payload"] == (None if page_id in (1, 2) else payload)
    assert warc.read_archives(warc.archive_pages(pages.limit(0), folder), folder).count() == 0


def test_chat_text_reads_back(spark):
    # made-up turns: other templates' control strings, escapes of them, empty and repeated rows
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", r"<\|im_sep|> <\\/s>", None, "", "<|im_sep|>", "a\nb"]
    roles = ["user", "assistant", "assistant", "system", None, "user\n%", "user"]
    rows = [(1, i, r, t, "x") for i, (r, t) in enumerate(zip(roles, texts, strict=True))]
    rows += [(2, None, "assistant", "same", "x")] * 2 + [(None, 1, "user", "hi", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    made = chat.format_conversations(turns)
    read = made.select("conv_id", chat.read_turns(chat.full_text(F.col("segments"))).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"))
    found = {r["conv_id"]: r for r in read.collect()}
    assert [(t["role"], t["text"]) for t in found[1]["turns"]] == [(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
    assert found[1]["loss"] == texts[1] + texts[2]
    assert found[2]["loss"] == "samesame" and len(found[None]["turns"]) == 1
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_fingerprints_estimate_weighted_similarity(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(40):
        a = rng.choices(words, range(1, 81), k=200)
        b = a[: 5 * i] + rng.choices(words, k=200 - 5 * i)
        rows.append((i, " ".join(a), "\n".join(b).upper()))
    rows += [(100, None, ""), (101, "one", None), (102, "same text", "Same\ttext ")]
    df = spark.createDataFrame(rows, "word long, text string, other string")
    prints = fingerprints.fingerprint_texts(df, ["word"], ["text", "other"])
    found = {r["word"]: r["near"] for r in df.select("word").join(prints, "word", "left").withColumn("near", fingerprints.likeness(F.col("text"), F.col("other"))).collect()}
    errors = []
    for i, a, b in rows[:40]:
        a, b = Counter(a.split()), Counter(b.lower().split())
        errors.append(found[i] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09
    assert (found[100], found[101], found[102]) == (1.0, 0.0, 1.0)


def test_fingerprints_of_long_texts_with_rare_words(spark):
    rng = np.random.default_rng(6)
    rows, expected = [], []
    for i, size in enumerate([20_000, 20_000, 100_000]):
        a, b = (rng.zipf(1.3, size) % 1_000_000 for _ in range(2))
        rows.append((i, " ".join(map(str, a)), " ".join(map(str, b))))
        a, b = Counter(a.tolist()), Counter(b.tolist())
        expected.append(sum((a & b).values()) / sum((a | b).values()))
    df = spark.createDataFrame(rows, "id long, text string, other string")
    prints = fingerprints.fingerprint_texts(df, ["id"], ["text", "other"], samples=512)
    found = [r[0] for r in prints.orderBy("id").select(fingerprints.likeness(F.col("text"), F.col("other"))).collect()]
    assert np.abs(np.subtract(found, expected)).max() < 0.08, (found, expected)


def test_fingerprints_of_unique_keys_do_not_gather_words(spark):
    texts = [("a b a  C\tc", "b"), ("a " * 300 + "b", None), (None, "x y x"), ("", " \n"), (None, None), ("\u03a3 \u00e9", "\u03c3 \u00c9")]
    df = spark.createDataFrame([(i or None, *t) for i, t in enumerate(texts)], "id long, text string, other string")
    columns = ["id"], ["text", "other"]
    alone = fingerprints.fingerprint_texts(df, *columns, unique_keys=True)
    assert sorted(alone.collect(), key=str) == sorted(fingerprints.fingerprint_texts(df, *columns).collect(), key=str)
    assert {r["id"] for r in alone.collect()} == {None, 1, 2, 5}  # those with a word
    grouped = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", alone._jdf.queryExecution().sparkPlan().toString())
    assert grouped and not any("term" in keys for keys in grouped)


def test_fingerprints_count_rows_with_equal_keys_as_one_text(spark):
    schema = "id long, text string"
    parts = spark.createDataFrame([(1, "a b a"), (1, "b c"), (1, None), (None, "x"), (None, "x y")], schema)
    whole = spark.createDataFrame([(1, "a b a b c"), (None, "x x y")], schema)
    found, expected = (sorted(fingerprints.fingerprint_texts(df, ["id"], ["text"]).collect(), key=str) for df in (parts, whole))
    assert found == expected


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 16))
    vectors[200:600] = vectors[200]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5001, None), (5002, []), (5003, [0.0] * 16), (5004, [float("nan")] * 16), (5005, [None] * 16), (5006, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id > 5000"), 5, block_rows=400).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5]
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(best) & set(own.vec_id))
        if 200 <= q < 600:
            assert own.vec_id.tolist() == best.tolist()
    assert hits >= 0.9 * 5 * 30
    assert found.query_id.max() < 5000
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_packing_is_whole_and_tight(spark):
    from tokenizers import Tokenizer

    # made-up texts: control strings, odd blanks, contractions, one over several sequences
    texts = [None, "", "It's <|endoftext|> don't stop\x1cnow  \n\n é 42 ...", "long words " * 500, *[f"text {i} " * (i % 40) for i in range(300)], "same", "same"]
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    found = packing.pack_documents(docs, capacity=128).toPandas()
    plain = Tokenizer.from_file(packing.default_tokenizer())
    ids = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4") for t in texts]
    expected = sorted((i, s, len(x[s : s + 128]), zlib.crc32(x[s : s + 128].tobytes())) for i, x in enumerate(ids) for s in range(0, len(x), 128))
    assert sorted(zip(found.doc_id.fillna(0).astype(int), found.start, found.length, found.ids_crc32, strict=True)) == expected
    assert [zlib.crc32(np.array(x, dtype="<u4").tobytes()) for x in found.ids] == found.ids_crc32.tolist()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 128
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 128) + 2
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_encoder_forgets_only_rare_pieces(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "CACHED_PIECES", 50)
    path = packing.default_tokenizer()
    encoder, plain, rng = packing.PieceEncoder(path), Tokenizer.from_file(path), random.Random(2)
    for _ in range(20):
        texts = ["".join(rng.choices("aB'sStTreLl dm.,!<|=é漢İſß9½\n\t-_Σ\u0301\u0338", k=25)) + " often seen" for _ in range(30)]
        assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    assert "often" in encoder.known and len(encoder.known) < 1000


def test_encoder_remembers_many_pieces_in_little_memory():
    encoder = packing.PieceEncoder(packing.default_tokenizer())
    letters = str.maketrans("0123456789", "abcdefghij")
    tracemalloc.start()
    try:
        for start in range(0, 100_000, 20_000):
            encoder.encode([" ".join(str(k).translate(letters) for k in range(start, start + 20_000))])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(encoder.known) >= 100_000 and held < 10_000_000
