"""Byte-level BPE: texts to token ids and back.

Encoding looks up whole chunks of text (a word with the space before it) that
the task has met before. New words become rows of a DuckDB table inside the
task, and a recursive query contracts each word's leftmost pair of least rank,
found by joining its token positions with the merge table, until no pair is
left. Decoding joins token positions with the vocabulary and concatenates the
pieces in order. Spark deals out the documents; each task holds a few MB of
text, a bounded memory of words and a DuckDB connection with a memory limit.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.llm.words import offsets, slices

# The split pattern of the byte-level vocabularies: contractions, letters,
# numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of text and number of token ids handled at once.
SLICE_CHARS, SLICE_IDS = 1_000_000, 500_000
# Bytes of chunks and their ids that a worker process remembers, about; the memory starts anew beyond that.
REMEMBERED = 150_000_000
# Bytes of a remembered chunk beside its text and ids.
OVERHEAD = 200
# Bytes from which a word is contracted at many places in one round.
LONG_WORD = 256

# ``ids`` is a word's tokens so far. ``best`` packs rank and position, so that
# its minimum is the leftmost pair of least rank.
CONTRACT = """
WITH RECURSIVE state(word, ids, done) AS (
  SELECT word, ids, false FROM words
  UNION ALL
  SELECT s.word,
         CASE WHEN best IS NULL THEN s.ids
              ELSE s.ids[:best % 4294967296 - 1] || [(best // 4294967296)::INT] || s.ids[best % 4294967296 + 2:] END,
         best IS NULL
  FROM (SELECT * FROM state WHERE NOT done) s LEFT JOIN (
    SELECT word, min(merged::BIGINT * 4294967296 + position) AS best
    FROM (SELECT word, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, unnest(range(1, len(ids))) AS position
          FROM state WHERE NOT done) pairs
    JOIN merges USING (a, b) GROUP BY word) USING (word)
)
SELECT word, ids FROM state WHERE done ORDER BY word
"""

# The same for long words, with all contractions in one round whose order doesn't matter. A pair can go at once if
# neither of its tokens can ever join a neighbour at a lower rank, whatever the neighbour grows into, nor can its
# result. Of a run of one token every second pair goes, from the left. Besides, the leftmost pair of least rank goes in
# every stretch of tokens between places where no token can ever reach across.
CONTRACT_LONG = """
WITH RECURSIVE state(word, ids, done) USING KEY (word) AS (
  SELECT word, ids, false FROM words
  UNION
  SELECT word, list(CASE WHEN goes THEN merged ELSE id END ORDER BY position) FILTER (NOT gone), NOT bool_or(goes)
  FROM (
    SELECT *, lag(goes, 1, false) OVER (PARTITION BY word ORDER BY position) AS gone
    FROM (
      SELECT word, position, id, merged, merged IS NOT NULL AND (
               merged::BIGINT * 4294967296 + position = min(merged::BIGINT * 4294967296 + position) OVER (PARTITION BY word, stretch)
               OR right_free AND run % 2 = 1 AND (position - run // 2) % 2 = 0 AND (position = run // 2 OR repeats)) AS goes
      FROM (
        SELECT t.word, t.position, t.id, m.merged, m.repeats,
               count(*) FILTER (j.pair IS NULL) OVER (PARTITION BY word ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch,
               coalesce(r1.least >= m.merged, true) AND coalesce(r2.least > m.merged, true) AS right_free,
               max(CASE WHEN before_id <> t.id OR t.id <> next_id
                        THEN position * 2 + (coalesce(l1.least > m.merged, true) AND coalesce(l2.least > m.merged, true))::INT END)
                 OVER (PARTITION BY word ORDER BY position ROWS UNBOUNDED PRECEDING) AS run
        FROM (SELECT word, unnest([-1] || ids[:-2]) AS before_id, unnest(ids) AS id, unnest(ids[2:] || [-1]) AS next_id,
                     unnest((ids[3:] || [-1, -1])[:len(ids)]) AS after_id, unnest(range(1, len(ids) + 1)) AS position
              FROM state WHERE NOT done) t
        LEFT JOIN merges m ON t.id = m.a AND next_id = m.b
        LEFT JOIN joinable j ON j.pair = t.id::BIGINT * 4294967296 + next_id
        LEFT JOIN least_left l1 ON l1.pair = before_id::BIGINT * 4294967296 + t.id
        LEFT JOIN least_left l2 ON l2.pair = before_id::BIGINT * 4294967296 + m.merged
        LEFT JOIN least_right r1 ON r1.pair = next_id::BIGINT * 4294967296 + after_id
        LEFT JOIN least_right r2 ON r2.pair = m.merged::BIGINT * 4294967296 + after_id)))
  GROUP BY word
)
SELECT word, ids FROM state ORDER BY word
"""

# ``least_left`` has, for tokens x and b, the least rank at which b joins any token that ends in x; ``least_right``, for a
# and x, that at which a joins any token that begins with x. ``joinable`` has the pairs x, y where a token that ends in x
# can join one that begins with y. ``repeats`` tells whether "aaaa" becomes "aa" twice.
NEIGHBOURS = """
CREATE TABLE least_left AS
SELECT part::BIGINT * 4294967296 + b AS pair, min(merged) AS least FROM merges JOIN suffixes ON a = token GROUP BY ALL;
CREATE TABLE least_right AS
SELECT a::BIGINT * 4294967296 + part AS pair, min(merged) AS least FROM merges JOIN prefixes ON b = token GROUP BY ALL;
CREATE TABLE joinable AS
SELECT DISTINCT s.part::BIGINT * 4294967296 + p.part AS pair FROM merges JOIN suffixes s ON a = s.token JOIN prefixes p ON b = p.token;
CREATE OR REPLACE TABLE merges AS
SELECT m.*, m.a = m.b AND coalesce(x.least > merged, true) AND coalesce(y.least > merged, true) AS repeats
FROM merges m LEFT JOIN least_left x ON x.pair = merged::BIGINT * 4294967296 + a LEFT JOIN least_left y ON y.pair = merged::BIGINT * 4294967296 + merged;
"""

JOINED = """
SELECT row, string_agg(piece, '' ORDER BY position) AS text FROM ids JOIN pieces USING (id) GROUP BY row ORDER BY row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file ``path`` (a token in base 64 and its rank on each line), read by the driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes texts and decodes ids by a vocabulary; made once per worker process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(PATTERN).findall
        self.chunks = regex.compile(r"\s*\S+|\s+").findall
        # White space that a cut at single spaces would split into too many tokens.
        self.blank_run = regex.compile(r"\s (?:\s|\Z)").search
        self.bytes_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        # A chunk's ids as bytes; chunks in ``after_space`` have a space before them.
        self.plain: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}
        self.remembered = 0
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        pairs = np.array([(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
                          if t[:k] in ranks and t[k:] in ranks], dtype=np.int32).reshape(-1, 3)
        self._table("pairs", dict(zip(("a", "b", "merged"), pairs.T.copy(), strict=True)))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM pairs")
        # Latin-1 has a character for each byte, so that any bytes can be joined as text.
        self._table("vocabulary", {"id": pa.array(ranks.values(), pa.int32()), "piece": pa.array([t.decode("latin-1") for t in ranks], pa.string())})
        self.db.execute("CREATE TABLE pieces AS SELECT * FROM vocabulary")
        self.has_neighbours = False
        self.largest = max(ranks.values(), default=-1)
        for name in ("pairs", "vocabulary"):
            self.db.unregister(name)

    def _table(self, name: str, columns: dict) -> None:
        self.db.register(name, pa.table(columns))

    def _learn_neighbours(self) -> None:
        """Makes the tables that only long words need."""
        ranks = self.ranks
        for name, parts in (("suffixes", lambda t: (t[k:] for k in range(len(t)))), ("prefixes", lambda t: (t[:k] for k in range(1, len(t) + 1)))):
            rows = np.array([(ranks[part], rank) for t, rank in ranks.items() for part in parts(t) if part in ranks], dtype=np.int32)
            self._table(name, {"part": rows[:, 0].copy(), "token": rows[:, 1].copy()})
        self.db.execute(NEIGHBOURS)
        self.has_neighbours = True

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as bytes of 32-bit integers."""
        out = [b""] * len(words)
        for query, some in ((CONTRACT, [i for i, w in enumerate(words) if len(w) < LONG_WORD]),
                            (CONTRACT_LONG, [i for i, w in enumerate(words) if len(w) >= LONG_WORD])):
            if not some:
                continue
            if query is CONTRACT_LONG and not self.has_neighbours:
                self._learn_neighbours()
            ends = np.cumsum([0] + [len(words[i]) for i in some]).astype(np.int32)
            ids = self.bytes_ids[np.frombuffer(b"".join(words[i] for i in some), dtype=np.uint8)]
            self._table("words", {"word": pa.array(some, pa.int64()), "ids": pa.ListArray.from_arrays(ends, ids)})
            found = self.db.sql(query).to_arrow_table()
            for part in found.to_batches():
                ids, ends = part["ids"], part["ids"].offsets.to_numpy()
                flat, first = ids.values.to_numpy().astype(np.int32).tobytes(), ends[:-1].tolist()
                for i, a, b in zip(part["word"].to_pylist(), first, ends[1:].tolist(), strict=True):
                    out[i] = flat[4 * a:4 * b]
        return out

    def learn(self, chunks: list[str]) -> list[bytes]:
        """The ids of chunks that are not remembered."""
        words = [[w.encode() for w in self.split(c)] for c in chunks]
        ranks = self.ranks
        new = list({w for ws in words for w in ws if w not in ranks})
        ids = dict(zip(new, self.merge(new), strict=True))
        return [b"".join([ids[w] if w in ids else ranks[w].to_bytes(4, "little") for w in ws]) for ws in words]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        if self.remembered > REMEMBERED:
            self.plain.clear()
            self.after_space.clear()
            self.remembered = 0
        cut = []
        for text in texts:
            if self.blank_run(text):
                cut.append((self.chunks(text), []))
            else:
                first, *rest = text.split(" ")
                cut.append(([first], rest))
        for known, part, before in ((self.plain, 0, ""), (self.after_space, 1, " ")):
            new = list(set().union(*[c[part] for c in cut]).difference(known))
            ids = self.learn([before + c for c in new])
            known.update(zip(new, ids, strict=True))
            self.remembered += sum(map(len, new)) + sum(map(len, ids)) + OVERHEAD * len(new)
        plain, after = self.plain.__getitem__, self.after_space.__getitem__
        rows = [b"".join([*map(plain, head), *map(after, rest)]) for head, rest in cut]
        ends = np.cumsum([0] + [len(r) // 4 for r in rows]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(rows), dtype=np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; an id outside the vocabulary raises an error."""
        texts = [b""] * len(ids)
        for part in slices(np.diff(ids.offsets.to_numpy()), SLICE_IDS):
            some = ids[part]
            flat, lengths = some.flatten(), np.diff(some.offsets.to_numpy())
            if len(flat) and not 0 <= flat.to_numpy().min() <= flat.to_numpy().max() <= self.largest:
                raise ValueError("a token id is not in the vocabulary")
            self._table("ids", {"row": np.repeat(np.arange(part.start, part.stop), lengths), "position": np.arange(len(flat)), "id": flat})
            for row, text in self.db.execute(JOINED).fetchall():
                texts[row] = text.encode("latin-1")
        self.db.unregister("ids")
        return pa.array(texts, pa.binary())


# The codec of a worker process, under the digest of its vocabulary. Only the latest is kept.
_made: dict[bytes, Codec] = {}


def _codec(digest: bytes, sent: Broadcast) -> Codec:
    if digest not in _made:
        _made.clear()
        _made[digest] = Codec(sent.value)
    return _made[digest]


def _sent(docs: DataFrame, ranks: dict[bytes, int]) -> tuple[bytes, Broadcast]:
    """The digest of a vocabulary, and the vocabulary for all tasks: 50,000 short tokens, whatever the data."""
    return hashlib.sha256(repr(ranks).encode()).digest(), docs.sparkSession.sparkContext.broadcast(ranks)


def encode(docs: DataFrame, ranks: dict[bytes, int], *, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``id_col`` and ``ids``, the token ids of each whole text.

    Ids are those that the tiktoken library gives without special tokens. A NULL
    or empty text has no ids. Rows stay as they are, NULL or repeated ids too.
    With ``decoded``, the ids are decoded again at once, into a column of that name.
    """
    digest, sent = _sent(docs, ranks)
    names = ["id", "ids", *["decoded"] * decoded]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(digest, sent)
        for batch in batches:
            texts = batch["text"]
            for part in slices(np.diff(offsets(texts)), SLICE_CHARS):
                ids = codec.encode(texts[part].to_pylist())
                yield pa.RecordBatch.from_arrays([batch["id"][part], ids, *[codec.decode(ids) for _ in names[2:]]], names)

    kinds = [docs.schema[id_col].dataType, T.ArrayType(T.IntegerType()), T.BinaryType()]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=False)])
    return texts.mapInArrow(encoded, schema).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks: dict[bytes, int], *, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col``, ``ids_col`` and ``decoded`` (binary): the bytes that the ids stand for.

    No ids, or NULL, give no bytes. An id outside the vocabulary raises an error.
    """
    digest, sent = _sent(tokens, ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _codec(digest, sent).decode(batch["ids"])], [*batch.schema.names, "decoded"])

    rows = tokens.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())])
    return rows.mapInArrow(decoded, schema).withColumnsRenamed({"id": id_col, "ids": ids_col})


def round_trip(docs: DataFrame, ranks: dict[bytes, int], *, id_col: str = "doc_id", text_col: str = "text",
               keep_ids: bool = False) -> DataFrame:
    """Per document: ``n_tokens`` and digests of its ids (decimal, one space between) and of the decoded bytes.

    With ``keep_ids``, the ``ids`` themselves too.
    """
    back = encode(docs, ranks, id_col=id_col, text_col=text_col, decoded=True)
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return back.select(id_col, F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(decimal, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), *["ids"] * keep_ids)
