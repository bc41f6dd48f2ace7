"""Secret scanning with one automaton for all rules.

The rules' patterns are compiled into a single minimal automaton that reads
each byte of a text once. Only a text in which it reaches a rule's end is
read again, by that rule's own two small automata, for the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from netpulse.llm.automaton import Automaton, compile_patterns, longest_match, match_starts
from netpulse.llm.tables import map_arrow, read_table


#: The line that closes a key, after blanks, quotes and escaped line ends.
KEY_END = re.compile(rb"""(?:[\s"'>]|\\[nr])*+-----END [A-Z ]*PRIVATE KEY-----+""")
#: Headers and base64 after a key's first line. Between lines may be blanks, quotes and escaped line ends.
#: A short piece counts only where it ends a line or the END line follows.
KEY_BODY = re.compile(
    rb"""(?:GAP(?:Proc-Type|DEK-Info):\x20?[^\s\\"']*+)*+(?:GAP[A-Za-z0-9+/=]{16,}+)*+(?:GAP[A-Za-z0-9+/=]++(?=["'\x20\t]*+(?:[\r\n\\]|-----END|\Z)))?""".replace(b"GAP", rb"""(?:[\s"'>]|\\[nr])*+""")
)


def private_key_end(data: bytes, at: int) -> int:
    """Where the private key ends whose first line ends at ``at``.

    That is after its last line of base64, and after the END line if that comes
    next. Whatever else stands between the two lines is no part of a key.
    """
    body = KEY_BODY.match(data, at).end()
    line = KEY_END.match(data, body)
    return line.end() if line else body


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``before`` and then at least ``least`` characters of ``value``.

    A match takes all value characters that follow; one with fewer than
    ``least`` is dropped together with whatever lies inside it. ``extend``
    finds the end of a secret that goes on after them.
    """

    kind: str
    before: str
    value: str
    least: int
    ignore_case: bool = False
    extend: Callable[[bytes, int], int] | None = None


RULES = (
    Rule("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "-", 5, extend=private_key_end),
)
SPANS = "array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class Scanner:
    """The combined automaton, and for each rule those that find its spans."""

    rules: tuple[Rule, ...]
    combined: Automaton
    exact: tuple[tuple[Automaton, Automaton, Automaton], ...]


@lru_cache(maxsize=4)
def build_scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """Compile the rules; takes a second or so, once."""
    whole = [(f"{r.before}{r.value}+", r.ignore_case) for r in rules]
    return Scanner(
        rules,
        compile_patterns([(f"{r.before}{r.value}{{{r.least},}}", r.ignore_case) for r in rules]),
        tuple(
            (compile_patterns([w], backwards=True), compile_patterns([w], anywhere=False), compile_patterns([(r.before, r.ignore_case)], anywhere=False))
            for r, w in zip(rules, whole, strict=True)
        ),
    )


class TextScanner:
    """A scanner unfolded for fast use in one process."""

    def __init__(self, scanner: Scanner) -> None:
        self.rules = scanner.rules
        self.first = scanner.combined.rows()
        self.exact = [tuple(a.rows() for a in automata) for automata in scanner.exact]

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in code points, by start, then in the rules' order."""
        data = (text or "").encode("utf-8", "surrogatepass")
        row, ended = self.first, 0
        for byte in data:
            row = row[byte]
            if row[256]:
                ended |= row[256]
        found = []
        for k, rule in enumerate(self.rules):
            if ended >> k & 1:
                backwards, forwards, before = self.exact[k]
                done = 0
                for start in match_starts(backwards, data):
                    if start >= done:
                        done = longest_match(forwards, data, start)
                        if done - longest_match(before, data, start) >= rule.least:
                            done = rule.extend(data, done) if rule.extend else done
                            found.append((start, k, done))
        if len(data) != len(text or ""):
            marks = sorted({x for start, _, end in found for x in (start, end)})
            points, at, last = {}, 0, 0
            for mark in marks:
                at += len(data[last:mark].decode("utf-8", "surrogatepass"))
                points[mark], last = at, mark
            found = [(points[start], k, points[end]) for start, k, end in found]
        return [(self.rules[k].kind, start, end) for start, k, end in sorted(found)]


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by ``[KIND]``; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, from its whole text.

    A null or empty text has no spans. Spans of different kinds may overlap.
    Repeated rows are kept; other columns are ignored.
    """
    scanner = build_scanner(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_scanner = TextScanner(scanner)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in text_scanner.spans(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(rows, kind)], ["doc_id", "spans"])

    return map_arrow(docs.select("doc_id", "text"), scan, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns, with secrets in ``text`` replaced by their kind.

    ``n_chars``, if there is one, becomes the new length of texts that changed.
    """
    scanner = build_scanner(rules)
    schema = StructType([StructField(f.name, f.dataType, True) for f in docs.schema.fields])
    names = docs.columns
    counted = "n_chars" in names and isinstance(docs.schema["n_chars"].dataType, LongType)
    if not isinstance(docs.schema["text"].dataType, StringType):
        raise TypeError("text must be a string column")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_scanner = TextScanner(scanner)
        for batch in batches:
            columns = dict(zip(names, batch.columns, strict=True))
            texts = columns["text"].to_pylist()
            lengths = columns["n_chars"].to_pylist() if counted else []
            for i, text in enumerate(texts):
                if found := text_scanner.spans(text):
                    texts[i] = redacted(text, found)
                    if counted:
                        lengths[i] = len(texts[i])
            columns["text"] = pa.array(texts, pa.string())
            if counted:
                columns["n_chars"] = pa.array(lengths, pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return map_arrow(docs, clean, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the base kinds."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = ("assign", "access", "hex")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
