"""SentencePiece encoding and decoding as a batched Viterbi search in NumPy.

Distinct words of a batch are put into matrices of about equal length and
advance together, character by character.  Hashes of all substrings that end
at a character are looked up among the sorted keys of the pieces, and the best
admissible piece is kept as a backpointer.

The vocabularies are byte-pair ones, whose encoding is not the one with the
highest sum of scores.  It is known, however, that a sequence of pieces is the
byte-pair encoding of its text exactly if every two neighbours are, so a piece
is admissible after the piece before it only if the two would not have merged
differently.  That leaves one path, the same as the reference encoder's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from raterlens.llm.text_arrays import chunks, mix, text_buffers

SPACE = 0x2581
#: Characters whose new words are encoded together, characters that are hashed at a time,
#: and cells of the word matrices that advance together.
BLOCK = 1 << 20
HASHED = 1 << 17
CELLS = 1 << 18
MERGED = 1
BYTE = 6
NEVER = np.iinfo(np.int64).max
CACHE_BITS = 20
REMEMBERED_WORDS = 1 << 19
_BASE = np.uint64(0xD1B54A32D192ED03)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary as arrays.  The id after the last stands for a character without a piece."""

    keys: np.ndarray
    key_ids: np.ndarray
    longest: int
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_rank: np.ndarray
    bytes_at: np.ndarray
    alone: np.ndarray
    texts: tuple[bytes, ...]
    prefix: bool


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    tables = [np.multiply.accumulate(np.append(np.uint64(1), np.full(size, b, np.uint64))) for b in (_BASE, inverse)]
    return tables[0], tables[1]


def _running(codes: np.ndarray) -> np.ndarray:
    """Running hash sums along the last axis, with a zero in front."""
    terms = mix(codes.astype(np.uint64) + np.uint64(1)) * _powers(1 << max(16, codes.shape[-1].bit_length()))[0][:codes.shape[-1]]
    return np.concatenate([np.zeros((*codes.shape[:-1], 1), np.uint64), np.cumsum(terms, axis=-1, dtype=np.uint64)], axis=-1)


def _span_hash(low: np.ndarray, high: np.ndarray, start: np.ndarray | int, size: int) -> np.ndarray:
    return mix((high - low) * _powers(1 << max(16, size.bit_length()))[1][start])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a byte-pair model file; by default the one in the folder that TOKENIZER_DIR names."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    return parse_pieces(file.read_bytes())


def parse_pieces(raw: bytes) -> PieceModel:
    """The arrays of a serialised model.

    Models of another type, that normalise text, or whose pieces continue
    past the start of a word are refused.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(raw)
    normal = proto.normalizer_spec
    if proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE:
        raise ValueError("not a byte-pair model")
    if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
        raise ValueError("only models with byte fallback that keep the text as it is are supported")
    pieces = [(i, p.piece, p.score) for i, p in enumerate(proto.pieces) if p.type == MERGED]
    space = chr(SPACE)
    if any(space in p.lstrip(space) for _, p, _ in pieces):
        raise ValueError("a piece continues past the start of a word")
    size = len(proto.pieces) + 1
    ids = {p: i for i, p, _ in pieces}
    rank = np.full(size, -1)
    left, right = np.arange(size), np.arange(size)
    usable = {p for p in ids if len(p) == 1}
    pairs: dict[tuple[int, int], int] = {}

    def together(a: int, b: int) -> bool:
        limit = NEVER
        while pairs.get((a, b), NEVER) >= limit:
            if rank[a] < 0 and rank[b] < 0:
                return True
            if rank[a] > rank[b]:
                limit, a = rank[a], right[a]
            else:
                limit, b = rank[b] + 1, left[b]
        return False

    for place, (i, piece, _) in enumerate(sorted((p for p in pieces if len(p[1]) > 1), key=lambda p: -p[2])):
        for cut in range(1, len(piece)):
            a, b = piece[:cut], piece[cut:]
            if a in usable and b in usable and together(ids[a], ids[b]):
                rank[i], left[i], right[i] = place, ids[a], ids[b]
                pairs[ids[a], ids[b]] = place
                usable.add(piece)
                break
    keys = np.array([int(_span_hash(r[0], r[-1], 0, 1)) for r in (_running(_codes(p)) for p in usable)], np.uint64)
    order = np.argsort(keys)
    pair_keys = np.array([a << 32 | b for a, b in pairs], np.int64)
    pair_order = np.argsort(pair_keys)
    bytes_at = np.full(256, 0)
    texts = []
    for i, p in enumerate(proto.pieces):
        if p.type == BYTE:
            bytes_at[int(p.piece[1:-1], 16)] = i
        texts.append(bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(space, " ").encode() if p.type == MERGED else b"")
    alone = np.ones(0x110000, bool)
    for p in usable:
        if len(p) > 1:
            alone[[ord(c) for c in p]] = False
    return PieceModel(keys[order], np.array([ids[p] for p in usable])[order], max(map(len, usable)), rank, left, right,
                      pair_keys[pair_order], np.array(list(pairs.values()))[pair_order], bytes_at, alone, tuple(texts),
                      normal.add_dummy_prefix)


class Encoder:
    """Encodes batches of texts; remembers admissible neighbours and, up to a bound, words."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.known = np.full(1 << CACHE_BITS, -1)
        self.verdict = np.zeros(1 << CACHE_BITS, bool)
        self.likely = np.zeros(1 << CACHE_BITS, bool)
        self.likely[model.keys >> np.uint64(64 - CACHE_BITS)] = True
        self._forget()

    def _forget(self) -> None:
        self.seen = np.zeros(0, np.uint64)
        self.seen_at, self.seen_count = np.zeros((2, 0), np.int64)
        self.seen_pieces = np.zeros(0, np.int32)

    def _together(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether byte-pair merging of the joined texts would leave just these two pieces."""
        pair = a << 32 | b
        slot = (mix(pair.view(np.uint64)) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        new = np.flatnonzero(self.known[slot] != pair)
        result = self.verdict[slot]
        if len(new):
            distinct, inverse = np.unique(pair[new], return_inverse=True)
            answer = self._check(distinct >> 32, distinct & 0xFFFFFFFF)
            result[new] = answer[inverse]
            self.known[slot[new]], self.verdict[slot[new]] = pair[new], result[new]
        return result

    def _check(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        m = self.model
        result = np.zeros(len(a), bool)
        rows, limit = np.arange(len(a)), np.full(len(a), NEVER)
        while len(rows):
            at, found = _find(m.pairs, a << 32 | b)
            stays = np.where(found, m.pair_rank[at], NEVER) >= limit
            whole = (m.rank[a] < 0) & (m.rank[b] < 0)
            result[rows[stays & whole]] = True
            go = stays & ~whole
            rows, a, b = rows[go], a[go], b[go]
            first = m.rank[a] > m.rank[b]
            limit = np.where(first, m.rank[a], m.rank[b] + 1)
            a, b = np.where(first, m.right[a], a), np.where(first, b, m.left[b])
        return result

    def _advance(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last piece and its length for every prefix of each row of characters."""
        m, (rows, width) = self.model, words.shape
        running = _running(words)
        last = np.full((rows, width + 1), -1)
        back = np.zeros((rows, width + 1), np.int64)
        for end in range(1, width + 1):
            open_rows = np.arange(rows)
            for size in range(min(end, m.longest), 0, -1):
                start = end - size
                hashes = _span_hash(running[open_rows, start], running[open_rows, end], start, width)
                hits = np.flatnonzero(self.likely[hashes >> np.uint64(64 - CACHE_BITS)]) if size > 1 else np.arange(len(hashes))
                at, found = _find(m.keys, hashes[hits])
                piece = np.where(found, m.key_ids[at], len(m.rank) - 1)
                if size > 1:
                    hits, piece = hits[found], piece[found]
                if start:
                    fits = self._together(last[open_rows[hits], start], piece)
                    hits, piece = hits[fits], piece[fits]
                last[open_rows[hits], end], back[open_rows[hits], end] = piece, size
                open_rows = np.delete(open_rows, hits)
                if not len(open_rows):
                    break
        return last, back

    def _words(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the given words, one after the other, and how many each has."""
        m = self.model
        classes = np.where(sizes <= 16, sizes, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        owners, places, pieces = [], [], []
        for width in np.unique(classes):
            own = np.flatnonzero(classes == width)
            step = max(1, CELLS // int(width))
            for i in range(0, len(own), step):
                some = own[i:i + step]
                at = np.minimum(starts[some, None] + np.arange(width), len(codes) - 1)
                last, back = self._advance(codes[at])
                end, rows = sizes[some].copy(), np.arange(len(some))
                while len(rows):
                    piece = last[rows, end]
                    odd = piece == len(m.rank) - 1
                    owners.append(some[rows[~odd]]), places.append(end[~odd] * 4), pieces.append(piece[~odd])
                    for row, place in zip(some[rows[odd]].tolist(), end[odd].tolist(), strict=True):
                        raw = chr(codes[starts[row] + place - 1]).encode("utf-8", "surrogatepass")
                        owners.append(np.full(len(raw), row)), places.append(place * 4 - len(raw) + 1 + np.arange(len(raw)))
                        pieces.append(m.bytes_at[np.frombuffer(raw, np.uint8)])
                    end = end - back[rows, end]
                    rows, end = rows[end > 0], end[end > 0]
        owner, place = np.concatenate(owners), np.concatenate(places)
        order = np.lexsort((place, owner))
        return np.concatenate(pieces)[order].astype(np.int32), np.bincount(owner, minlength=len(starts))

    def _remember(self, words: np.ndarray, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where the words (sorted hashes) stand among those seen, after encoding the new ones."""
        if len(self.seen) > REMEMBERED_WORDS:
            self._forget()
        new = ~_find(self.seen, words)[1] if len(self.seen) else np.ones(len(words), bool)
        if new.any():
            pieces, counts = self._words(codes, starts[new], sizes[new])
            seen = np.concatenate([self.seen, words[new]])
            order = np.argsort(seen, kind="stable")
            self.seen = seen[order]
            self.seen_at = np.concatenate([self.seen_at, len(self.seen_pieces) + np.cumsum(counts) - counts])[order]
            self.seen_count = np.concatenate([self.seen_count, counts])[order]
            self.seen_pieces = np.concatenate([self.seen_pieces, pieces])
        return np.searchsorted(self.seen, words)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts and the offsets between them; an empty text has none."""
        m = self.model
        front = " " if m.prefix else ""
        shown = [front + t if t else "" for t in texts]
        codes = _codes("".join(shown)).copy()
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        codes[codes == 32] = SPACE
        bounds = np.append(0, np.cumsum([len(t) for t in shown]))
        gap, alone = codes == SPACE, m.alone[codes]
        begins = alone.copy()
        begins[1:] |= alone[:-1] | (gap[1:] & ~gap[:-1])
        begins[bounds[:-1][bounds[:-1] < len(codes)]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.append(starts, len(codes)))
        ids, counts = [], []
        for i, j in chunks(np.append(starts, len(codes)), BLOCK):
            block = codes[starts[i]:starts[j - 1] + sizes[j - 1]]
            found, each = self._block(block, starts[i:j] - starts[i], sizes[i:j])
            ids.append(found), counts.append(each)
        ends = np.cumsum(np.concatenate(counts))
        return np.concatenate(ids), np.append(0, ends)[np.searchsorted(starts, bounds)]

    def _block(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the words that make up the block, and how many each has."""
        parts = []
        for i, j in chunks(np.append(starts, len(codes)), HASHED):
            low, high = starts[i:j] - starts[i], starts[i:j] + sizes[i:j] - starts[i]
            running = _running(codes[starts[i]:starts[i] + high[-1]])
            parts.append(_span_hash(running[low], running[high], low, len(running) - 1))
        hashes = np.concatenate(parts)
        words, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._remember(words, codes, starts[first], sizes[first])
        each = self.seen_count[at][inverse]
        ends = np.cumsum(each)
        return self.seen_pieces[np.repeat(self.seen_at[at][inverse] - (ends - each), each) + np.arange(ends[-1])], each


def decode(ids: np.ndarray, model: PieceModel) -> str:
    """The text of the pieces, without the space that encoding put in front."""
    raw = b"".join(map(model.texts.__getitem__, ids.tolist()))
    if model.prefix:
        raw = raw.removeprefix(b" ")
    return raw.decode("utf-8", "replace")


def encode_documents(documents: DataFrame, model: PieceModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``round_trip``, then the ``keep`` columns.

    ``round_trip`` tells whether decoding gives back the exact text, which
    fails only for texts that hold the character U+2581, the mark for a space.
    A null or empty text has no pieces.  Repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kinds = dict(documents.dtypes)
    schema = ", ".join([f"doc_id {kinds['doc_id']}, ids array<int>, round_trip boolean", *[f"`{c}` {kinds[c]}" for c in keep]])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            _, bounds = text_buffers(batch.column(1))
            for i, j in chunks(bounds, BLOCK):
                part = batch.slice(i, j - i)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids, offsets = encoder.encode(texts)
                exact = [decode(ids[a:b], encoder.model) == t for t, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.array(exact, pa.bool_()),
                     *part.columns[2:]], ["doc_id", "ids", "round_trip", *keep])

    return documents.select("doc_id", "text", *keep).mapInArrow(tokenize, schema)
