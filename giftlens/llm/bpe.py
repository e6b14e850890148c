"""Byte-level BPE encoding and decoding of whole documents.

Every partition merges its own words in DuckDB: one row per token position, joined to the table of
mergeable pairs, contracted at the lowest-ranked pair until no pair is left. Only words that the worker has
not merged before are sent there, so a word's cost is paid once and not for each time it occurs.
Decoding joins the ids to their bytes and aggregates them in order.

Rows are independent: nothing is shuffled, and a lost executor costs its own partitions only.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from giftlens.llm.batches import slices

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same split for texts of Latin letters, where the standard library's classes agree; it takes half the time.
LATIN_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
NOT_LATIN = r"[^\t-\r\x20-\x7e\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]"
#: Bytes of text (or ids) that a worker handles at once.
SLICE_BYTES = 4_000_000
#: Merged words that a worker remembers.
KNOWN_WORDS = 500_000
#: Words merged by one query, and the length in bytes from which all equal pairs contract in one step.
WORDS_PER_QUERY, LONG_WORD = 60_000, 64

# The pair to contract travels as one number: rank, position, position of the right half.
_MERGE_WORDS = """
with recursive state(step, word, pos, tok) as (
  select 0, word, pos, tok from letters
  union all
  (with here as (select * from state),
  pairs as (
    select word, pos, tok, lead(word) over () as next_word, lead(pos) over () as next_pos,
           lead(tok) over () as next_tok
    from (select * from here order by word, pos)),
  best as (
    select word, min(merged::bigint * 1099511627776 + pos::bigint * 1048576 + next_pos) as pair
    from pairs join merges on tok = left_tok and next_tok = right_tok and word = next_word
    group by word)
  select step + 1, word, pos,
         case when pos = (pair // 1048576) % 1048576 then (pair // 1099511627776)::int else tok end
  from here join best using (word)
  where pos <> pair % 1048576))
select word, list(tok order by pos) as ids
from state join (select word, max(step) as step from state group by word) using (word, step)
group by word
"""

# Long words: every non-overlapping occurrence of the lowest pair at once, the leftmost first; -1 marks a
# position that its left neighbour has taken in.
_MERGE_LONG_WORDS = """
with recursive state(word, pos, tok) using key (word, pos) as (
  select word, pos, tok from letters
  union all
  (with pairs as (
    select *, lead(tok) over w as next_tok, row_number() over w as i
    from state where tok >= 0 window w as (partition by word order by pos)),
  ranked as (
    select pairs.*, merged, min(merged) over (partition by word) as best
    from pairs left join merges on tok = left_tok and next_tok = right_tok),
  runs as (
    select *, i - coalesce(max(case when merged is distinct from best then i end)
                           over (partition by word order by i), 0) as nth
    from ranked where best is not null),
  cut as (select *, coalesce(lag(nth) over (partition by word order by i) % 2 = 1, false) as taken from runs)
  select word, pos, case when taken then -1 when nth % 2 = 1 then best else tok end from cut))
select word, list(tok order by pos) as ids from state where tok >= 0 group by word
"""

# One thread reads the sorted rows, so the strings meet in order.
_DECODE = """
select doc, string_agg(chars, '') as chars
from (select doc, chars from ids join vocabulary using (tok) order by pos) group by doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file; the rank is the token's id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Codec:
    """One worker's tables in DuckDB and the words it has merged so far."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import numpy as np
        import regex

        self.np = np
        self.split_any = regex.compile(SPLIT_PATTERN).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall
        self.not_latin = re.compile(NOT_LATIN).search
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._table("merges", left_tok=[p[0] for p in pairs], right_tok=[p[1] for p in pairs],
                    merged=[p[2] for p in pairs])
        # Bytes as Latin-1 characters: one character a byte, so that strings aggregate and turn back.
        self._table("vocabulary", tok=list(ranks.values()), chars=[t.decode("latin-1") for t in ranks])

    def split(self, text: str | None) -> list[str]:
        if not text:
            return []
        return self.split_any(text) if self.not_latin(text) else self.split_latin(text)

    def _table(self, name: str, **columns: list) -> None:
        types = {"chars": pa.string()}
        source = pa.table({k: pa.array(v, types.get(k, pa.int32())) for k, v in columns.items()})
        self.db.register("source", source)
        self.db.execute(f"create table {name} as select * from source")
        self.db.unregister("source")

    def _merge(self, words: list[str], query: str) -> None:
        np = self.np
        raw = [w.encode() for w in words]
        lengths = np.array([len(w) for w in raw])
        starts = np.cumsum(lengths) - lengths
        letters = pa.table({
            "word": np.repeat(np.arange(len(raw), dtype=np.int32), lengths),
            "pos": (np.arange(lengths.sum()) - np.repeat(starts, lengths)).astype(np.int32),
            "tok": self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)],
        })
        self.db.register("letters", letters)
        found = self.db.sql(query).to_arrow_table().combine_chunks()
        self.db.unregister("letters")
        ids = found["ids"].combine_chunks()
        ends = ids.offsets.to_numpy()
        flat = ids.values.to_numpy().astype(np.int32)
        for word, a, b in zip(found["word"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
            self.known[words[word]] = flat[a:b].tobytes()

    def learn(self, words: set[str]) -> None:
        """Merge the words that are not known yet."""
        if len(self.known) > KNOWN_WORDS:  # short words come back most
            self.known = {w: ids for w, ids in self.known.items() if len(w) <= 8}
        short, long = [], []
        for word in words - self.known.keys():
            raw = word.encode()
            if raw in self.ranks:
                self.known[word] = self.np.int32(self.ranks[raw]).tobytes()
            else:
                (short if len(raw) < LONG_WORD else long).append(word)
        for i in range(0, len(short), WORDS_PER_QUERY):
            self._merge(short[i:i + WORDS_PER_QUERY], _MERGE_WORDS)
        if long:
            self._merge(long, _MERGE_LONG_WORDS)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        np = self.np
        split = [self.split(t) for t in texts]
        self.learn(set().union(*split))
        known = self.known
        ids = [b"".join([known[w] for w in words]) for words in split]
        ends = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(x) // 4 for x in ids], out=ends[1:])
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        np = self.np
        lengths = np.diff(ids.offsets.to_numpy())
        flat = ids.flatten()
        self.db.register("ids", pa.table({
            "doc": np.repeat(np.arange(len(ids), dtype=np.int32), lengths),
            "pos": np.arange(len(flat), dtype=np.int32),
            "tok": flat,
        }))
        found = self.db.sql(_DECODE).to_arrow_table()
        self.db.unregister("ids")
        out = [b""] * len(ids)
        for doc, chars in zip(found["doc"].to_pylist(), found["chars"].to_pylist()):
            out[doc] = chars.encode("latin-1")
        return out


_codecs: dict[str, Codec] = {}


def _codec(name: str, ranks: dict[bytes, int]) -> Codec:
    """The worker's codec for a vocabulary; the process keeps it from task to task."""
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = Codec(ranks)
    return _codecs[name]


def _apply(df: DataFrame, ranks_path: str, id_col: str, value_col: str, encode: bool, decode: bool) -> DataFrame:
    ranks = read_ranks(ranks_path)  # tens of thousands of tokens, whatever the size of the corpus
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    id_type = df.schema[id_col].dataType
    fields = [StructField("doc_id", id_type)]
    fields += [StructField("token_ids", ArrayType(IntegerType(), False))] if encode else []
    fields += [StructField("decoded", BinaryType())] if decode else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name, shared.value)
        for part in slices(batches, 1, SLICE_BYTES):
            ids = codec.encode(part.column(1).to_pylist()) if encode else part.column(1).fill_null([])
            columns = [part.column(0)] + [ids] * encode
            columns += [pa.array(codec.decode(ids), pa.binary())] if decode else []
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return df.select(id_col, value_col).mapInArrow(run, StructType(fields))


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row, without special tokens.

    A null text counts as empty and has no tokens. Other columns are not carried along.
    """
    return _apply(docs, ranks_path, id_col, text_col, encode=True, decode=False)


def decode(tokens: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``doc_id`` and ``decoded`` (the bytes that the ids stand for) of every row; null ids give no bytes."""
    return _apply(tokens, ranks_path, id_col, ids_col, encode=False, decode=True)


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode`` and ``decode`` in one pass: ``doc_id``, ``token_ids`` and ``decoded`` of every row."""
    return _apply(docs, ranks_path, id_col, text_col, encode=True, decode=True)
