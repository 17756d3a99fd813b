"""Byte-level BPE as a finite-state transducer, compiled lazily from the merge ranks.

Merging pairs by rank has a property that makes reading from left to right possible: the encoding of a text
up to one of its own token boundaries is the start of the encoding of the whole text.  A state of the
transducer is the bytes read since the last boundary that is certain.  After each byte it looks at every
way a token could still begin in these bytes and run on; the boundaries that all ways share are certain,
and their tokens are emitted.  States and steps are worked out when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from feedyard.sources.tables import read_table

#: How texts are split before merging; the rank files were made for it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


State = tuple[bytes, tuple[int, ...], tuple[int, ...]]
Growth = tuple[tuple[bytes, ...], tuple[int, ...]]
NEVER = 1 << 60  # the rank of merges that do not happen


class Transducer:
    """Turns the bytes of one piece of text to token ids, a byte at a time.

    A state is the bytes read since the last certain boundary; for each length of their beginning, where the
    last token of that beginning starts, from which every encoding can be followed backwards; and the places
    where a token that runs on can have begun.
    """

    start: State = (b"", (), (0,))

    def __init__(self, ranks: dict[bytes, int], max_steps: int = 200_000):
        self.ranks, self.max_steps = ranks, max_steps
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.steps: dict[bytes, tuple[list[int], State]] = {}
        self.growth: dict[bytes, tuple[Growth, Growth]] = {}

    def merge(self, piece: bytes, most: int = 1) -> list[bytes]:
        """Merge neighbours, the pair of lowest rank first, until no pair is a token or ``most`` parts are left."""
        rank, none = self.ranks.get, len(self.ranks) + 256
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while len(parts) > most and (least := min(pairs)) < none:
            at = pairs.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], none)
        return parts

    def tokens(self, read: bytes, starts: tuple[int, ...], end: int) -> list[int]:
        """The ids of ``read[:end]``."""
        ids = []
        while end:
            begin = starts[end - 1]
            ids.append(self.ranks[read[begin:end]])
            end = begin
        return ids[::-1]

    def edges(self, token: bytes) -> tuple[Growth, Growth]:
        """What stands at the left and at the right end of ``token`` while it is merged, from a byte to the whole.

        With each goes the rank of the merge that makes it longer.
        """
        found = self.growth.get(token)
        if found is None:
            left = right = ((token,), (NEVER,))
            if len(token) > 1:
                first, last = self.merge(token, 2)
                left, right = (
                    ((*parts, token), (*turns[:-1], self.ranks[token], NEVER))
                    for parts, turns in (self.edges(first)[0], self.edges(last)[1])
                )
            found = self.growth[token] = left, right
        return found

    def stay_apart(self, one: bytes, two: bytes) -> bool:
        """Whether no merge joins the end of token ``one`` to the beginning of token ``two``.

        Merges go by rank, so both ends grow in order of rank, and a pair across joins if its turn comes first.
        Tokens that stay apart from their neighbours are the encoding of what they spell.
        """
        rank = self.ranks.get
        ends, end_turns = (self.growth.get(one) or self.edges(one))[1]
        beginnings, beginning_turns = (self.growth.get(two) or self.edges(two))[0]
        i = j = 0
        while True:
            grown, other = end_turns[i], beginning_turns[j]
            across = rank(ends[i] + beginnings[j], NEVER)
            if across < grown and across <= other:
                return False
            if grown <= other:
                if grown == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def last_start(self, read: bytes, state: State) -> int:
        """Where the last token of ``read`` starts, given the state before its last byte."""
        _, starts, places = state
        for place in places:
            token = read[place:]
            if token in self.ranks and (not place or self.stay_apart(read[starts[place - 1] : place], token)):
                return place
        return len(read) - len(self.merge(read)[-1])

    def step(self, state: State, read: bytes) -> tuple[list[int], State]:
        """The tokens that the last byte of ``read`` makes certain, and the next state."""
        size = len(read)
        starts = (*state[1], self.last_start(read, state))
        places = [place for place in state[2] if read[place:] in self.beginnings]
        cut = 0
        if not places or places[0]:
            # Follow every way back; the last boundary that all share is certain.
            cut = size
            for place in reversed(places):
                while cut != place:
                    if cut > place:
                        cut = starts[cut - 1]
                    else:
                        place = starts[place - 1]
        places.append(size)
        if cut:
            rest = tuple([start - cut if start > cut else 0 for start in starts[cut:]])
            found = self.tokens(read, starts, cut), (read[cut:], rest, tuple([place - cut for place in places]))
        else:
            found = [], (read, starts, tuple(places))
        if len(self.steps) >= self.max_steps:
            self.steps.clear()
        self.steps[read] = found
        return found

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, state, steps = [], self.start, self.steps
        for i in range(len(piece)):
            read = state[0] + piece[i : i + 1]
            emitted, state = steps.get(read) or self.step(state, read)
            ids += emitted
        return ids + self.tokens(state[0], state[1], len(state[0]))


class Encoder(dict):
    """Encodes whole texts; remembers the ids of up to ``max_pieces`` pieces, packed as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT, max_pieces: int = 400_000):
        super().__init__()
        self.transducer, self.split, self.max_pieces = Transducer(ranks), regex.compile(split), max_pieces

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.max_pieces:
            self.clear()
        self[piece] = ids = array("i", self.transducer.encode(piece.encode())).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split.findall(text))), np.int32)


#: The encoder of this Python worker, kept between tasks with all it has worked out.
_encoders: dict[str, Encoder] = {}


def _encoder(key: str, ranks: dict[bytes, int], split: str) -> Encoder:
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks, split)
    return _encoders[key]


class Decoder:
    """Decodes a stream of ids to text; bytes of an unfinished character wait for the next ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {i: token for token, i in ranks.items()}
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", split: str = SPLIT) -> DataFrame:
    """``docs`` with its text column replaced by ``tokens``, the ids of the whole text.

    A null or empty text has no tokens; special tokens are ordinary text.  A column named ``tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = hashlib.sha256(repr((split, sorted(ranks.items()))).encode()).hexdigest()
    others = [c for c in docs.columns if c not in (text_col, "tokens")]
    source = docs.select(*others, F.coalesce(text_col, F.lit("")).alias("tokens"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared.value, split)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                found = [encoder.encode(text) for text in rows["tokens"].to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], tokens], rows.schema.names)

    schema = source.schema
    return source.mapInArrow(work, StructType(schema.fields[:-1]).add("tokens", ArrayType(IntegerType())))


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its tokens (null: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    source = encoded.drop("decoded")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                ids = rows[tokens_col].flatten().to_numpy().tolist()
                ends = np.cumsum(pc.list_value_length(rows[tokens_col]).fill_null(0)).tolist()
                texts = [decoder.feed(ids[a:b], last=True) for a, b in zip([0, *ends], ends, strict=False)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"])

    schema = source.schema
    return source.mapInArrow(work, StructType(list(schema.fields)).add("decoded", StringType()))


def document_tokens(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    The ranks are those of ``ranks_path``, by default the multilingual file in the folder ``TOKENIZER_DIR``.
    """
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    digested = encoded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        "tokens",
    )
    decoded = decode_texts(digested, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
