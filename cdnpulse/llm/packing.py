"""Pack tokenized documents into sequences of one length: concatenate and cut.

All documents form one stream of token ids, each ended by an end token, and the
stream is cut every ``length`` ids.  A first pass tokenizes and numbers the ids
within each partition; partition totals give every partition its place in the
stream; a second pass cuts documents at the sequence borders.  Only the last
sequence can be short, so at most one is padded.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdnpulse.llm.lineage import checkpointed
from cdnpulse.llm.textarrays import IS_SPACE, span_hashes, text_blocks

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 1
SEQUENCE_LENGTH = 2048
TOKENIZE_BYTES = 1 << 18
KEPT_PIECES = 200_000

# A space starts a piece of its own unless white space may follow it.  The lead
# bytes listed begin white space beyond ASCII (and other characters).
_MAY_BE_SPACE = IS_SPACE.copy()
_MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class Tokenizer:
    """Byte-level BPE over whole blocks of texts.

    The split pattern never joins characters across the start of a run of white
    space, so a text can be cut before each single space.  Every distinct piece
    of a block needs tokenizing only once, and the first ``KEPT_PIECES`` of them
    are remembered for later blocks."""

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
        self.coder = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.added = [token.encode() for token in added]
        self.width = np.zeros(max(ranks.values()) + 1, dtype=np.int32)
        for token, rank in ranks.items():
            self.width[rank] = len(token)
        # Sorted hashes of known pieces, with the place of their ids in ``ids``.
        self.hashes = np.zeros(0, np.uint64)
        self.count, self.offset = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.array([END_ID], dtype=np.int32)

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by ``END_ID``, and the
        number of ids of each text.  The vocabulary's added tokens have ids of
        their own, wherever a text spells them out."""
        ids, counts = self._encode_plain(data, at)
        raw = data.tobytes()
        if not any(token in raw for token in self.added):
            return ids, counts
        texts = np.split(ids, np.cumsum(counts)[:-1])
        for k, (a, b) in enumerate(zip(at, at[1:])):
            if any(token in raw[a:b] for token in self.added):
                texts[k] = np.array(self.coder.encode(raw[a:b].decode("utf-8"), allowed_special="all") + [END_ID], np.int32)
        return np.concatenate(texts), np.array([len(x) for x in texts])

    def _encode_plain(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[:-2] = (data[:-1] == 32) & ~_MAY_BE_SPACE[data[1:]]
        cut[at - 1] = False  # what follows belongs to the next text
        cut[at[:-1][at[1:] > at[:-1]]] = True
        cut[len(data)] = False
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))[:len(start)]
        hashes, first, piece = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[place] != hashes)
        place[new] = len(self.hashes) + np.arange(len(new))
        ids, counts = self._encode_pieces(data, start[first[new]], end[first[new]])
        known = (np.concatenate([self.hashes, hashes[new]]), np.concatenate([self.count, counts]),
                 np.concatenate([self.offset, len(self.ids) + np.cumsum(counts, dtype=np.int32) - counts]),
                 np.concatenate([self.ids, ids]))

        # Each text's pieces in order, then the end token, which is ids[0].
        ends_at = np.searchsorted(start, at[1:])
        per_piece = np.insert(known[1][place[piece]], ends_at, 1)
        source = np.insert(known[2][place[piece]], ends_at, 0)
        filled = np.cumsum(per_piece, dtype=np.int64)
        source = np.repeat(source - (filled - per_piece), per_piece) + np.arange(filled[-1])
        per_text = np.diff(filled[ends_at + np.arange(len(ends_at))], prepend=0)
        if len(new) and len(known[0]) <= KEPT_PIECES:
            order = np.argsort(known[0], kind="stable")
            self.hashes, self.count, self.offset, self.ids = *(x[order] for x in known[:3]), known[3]
        return known[3][source], per_text

    def _encode_pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces end to end, and the number of ids of each."""
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        # Pieces that begin with one space stay apart when put end to end; the
        # others, at most one for each text, are tokenized one by one.
        spaced = (data[start] == 32) & ~_MAY_BE_SPACE[data[np.minimum(start + 1, len(data) - 1)]]
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
        ids = self._ids(b"".join([p for p, apart in zip(pieces, spaced) if apart]))
        stop = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum((end - start)[spaced])) + 1
        counts = np.zeros(len(start), np.int32)
        counts[spaced] = np.diff(stop, prepend=0)
        others = [self._ids(pieces[k]) for k in np.flatnonzero(~spaced)]
        if not others:
            return ids, counts
        counts[~spaced] = [len(x) for x in others]
        out = np.empty(counts.sum(), np.int32)
        apart = np.repeat(spaced, counts)
        out[apart], out[~apart] = ids, np.concatenate(others)
        return out, counts

    def _ids(self, text: bytes) -> np.ndarray:
        return self.coder.encode_to_numpy(text.decode("utf-8"), disallowed_special=()).astype(np.int32)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines ``base64(token) rank`` beside Spark's driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def read_added_tokens(path: str) -> dict[str, int]:
    """Tokens that a vocabulary's JSON description adds to its merges, with ids."""
    with open(path, encoding="utf-8") as description:
        return {token["content"]: token["id"] for token in json.load(description)["added_tokens"]}


def tokenize(docs: DataFrame, ranks: dict[bytes, int], added: dict[str, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, part, before, ids`` for every row: the document's ids with its
    end token as little-endian integers of 2 or 4 bytes, and how many ids come
    before it in partition ``part``.  A null text is empty."""
    kind = _id_type(ranks, added)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, before = Tokenizer(shared.value, added), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, data, at in text_blocks(batch.column(1), TOKENIZE_BYTES):
                ids, counts = coder.encode(data, at)
                stops = np.cumsum(counts)
                raw = ids.astype(kind).tobytes()
                step = np.dtype(kind).itemsize
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(counts)),
                    pa.array(np.full(len(counts), part, np.int32)),
                    pa.array(before + stops - counts),
                    pa.array([raw[a:b] for a, b in zip((stops - counts) * step, stops * step)], pa.binary()),
                ], ["doc_id", "part", "before", "ids"])
                before += int(stops[-1])

    pair = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = pair.schema["doc_id"].dataType.simpleString()
    return pair.mapInArrow(run, f"doc_id {id_type}, part int, before long, ids binary")


def _id_type(ranks: dict[bytes, int], added: dict[str, int]) -> str:
    return "<u2" if max(*ranks.values(), *added.values()) < 1 << 16 else "<u4"


def pack(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH,
         doc_id: str = "doc_id", text: str = "text", added: dict[str, int] | None = None) -> DataFrame:
    """Cut the stream of all documents into sequences of ``length`` ids.
    ``added`` are the vocabulary's tokens besides its merges.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Every row of ``docs`` is
    packed, repeated rows and rows without an id too; a null or empty text is
    its end token alone, and an empty table gives no pieces.  Other columns are
    left out."""
    ranks, added = read_ranks(ranks_path), added or {}
    kind = _id_type(ranks, added)
    streams = checkpointed(tokenize(docs, ranks, added, doc_id, text))
    # One row per partition reaches Spark's driver, never ids or documents.
    width = np.dtype(kind).itemsize
    totals = dict(streams.groupBy("part").agg((F.sum(F.octet_length("ids")) / width).cast("long")).collect())
    parts = sorted(totals)
    base = dict(zip(parts, accumulate([totals[p] for p in parts], initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces = [], []
            for k, (part, before, ids) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                ids = np.frombuffer(ids, kind).astype("<u4")
                first = base[part] + before
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(first + start, length)
                    size = min(length - offset, len(ids) - start)
                    rows.append(k)
                    pieces.append((start, size, ids[start:start + size].tobytes(), len(ids), sequence, offset))
                    start += size
            columns = list(zip(*pieces)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64()))]
                + [pa.array(c, pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    id_type = streams.schema["doc_id"].dataType.simpleString()
    return streams.mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids binary, "
                                   "doc_tokens long, sequence_id long, offset long")
