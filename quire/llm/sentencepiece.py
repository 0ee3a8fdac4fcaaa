"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

Texts are cut into words at places that no piece spans, and the distinct words of equal length are
searched together, position by position. Hashes of all substrings that end at a position are looked
up among the sorted hashes of the pieces; the best piece is kept with its length as a backpointer.

For a unigram vocabulary the best piece has the highest total score. A merge (BPE) vocabulary has
no such total: there, a piece may follow another only if the merge order would leave the two
apart, and exactly one path through the word satisfies that. Both give the ids that the vocabulary's
own library gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
BASE = 0x9E3779B97F4A7C15  # of the rolling hash, modulo 2 ** 64
SLOT = 0x2545F4914F6CDD1D
MIX = np.uint64(0xD6E8FEB86659FD93)  # spreads the hashes of short strings over all 64 bits
NEVER = np.int64(1 << 40)
NONE, UNKNOWN = -1, -2  # no piece yet; a character that is not in the vocabulary
LONG_WORD = 48
TEXT_AT_ONCE = 4 << 20
WORDS_KEPT = 700_000
CHARACTERS_AT_ONCE = 1 << 18  # so that a search stays in the processor's cache
BUCKET_BITS, CACHE_BITS = 17, 21


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need to know of a SentencePiece model, as arrays over its ids."""

    texts: list[bytes]  # what an id decodes to
    pieces: list[str]  # "" for ids that do not stand for text
    scores: np.ndarray
    byte_ids: np.ndarray
    merges: bool
    left: np.ndarray  # the two pieces that were merged last into a piece; NONE for characters
    right: np.ndarray
    rank: np.ndarray  # order of the merge that makes a piece
    time: np.ndarray  # order of the latest merge within a piece
    usable: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a model file on the driver.

    The model must fall back to bytes for unknown characters and leave texts as they are, except
    that it marks their beginning with a space.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    probe = "a  ﬁ\tB "
    if model.decode(model.encode(probe)) != probe or model.encode_as_pieces("a")[0][0] != SPACE:
        raise ValueError(f"{path} normalises texts or has no byte fallback; neither is supported")
    n = model.vocab_size()
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
    names = [model.id_to_piece(i) for i in range(n)]
    pieces = ["" if odd else name for odd, name in zip(special, names)]
    byte_ids = np.zeros(256, np.int64)
    texts = [p.replace(SPACE, " ").encode() for p in pieces]
    for i in range(n):
        if model.is_byte(i):
            byte_ids[int(names[i][1:-1], 16)] = i
            texts[i] = bytes([int(names[i][1:-1], 16)])
    scores = np.array([model.get_score(i) for i in range(n)])
    real = np.array([bool(p) for p in pieces])
    merges = bool((scores[real] == np.round(scores[real])).all())  # log probabilities are no whole numbers
    rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64) + 1
    left, right, time = np.full(n, NONE), np.full(n, NONE), np.zeros(n, np.int64)
    usable = real.copy()
    if merges:
        by_text = {p: i for i, p in enumerate(pieces) if p}
        for i in sorted(np.flatnonzero(real), key=lambda i: len(pieces[i])):
            if len(pieces[i]) > 1:
                pair = _last_merge(pieces[i], by_text, rank)
                if pair is None:
                    usable[i] = False  # merging never arrives at this piece
                else:
                    left[i], right[i] = pair
                    time[i] = max(rank[i], time[pair[0]], time[pair[1]])
    return Vocabulary(texts, pieces, scores, byte_ids, merges, left, right, rank, time, usable)


def _last_merge(piece: str, by_text: dict[str, int], rank: np.ndarray) -> tuple[int, int] | None:
    """The two pieces that remain before the last merge of ``piece``."""
    parts = list(piece)
    while len(parts) > 2:
        options = [(rank[found], k) for k in range(len(parts) - 1)
                   if (found := by_text.get(parts[k] + parts[k + 1])) is not None]
        if not options:
            return None
        k = min(options)[1]
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    pair = by_text.get(parts[0]), by_text.get(parts[1])
    return None if None in pair else pair


class _Numbers(dict):
    """Numbers keys in the order they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Codec:
    """Encodes and decodes batches of texts; keeps the words it has met, up to a limit."""

    def __init__(self, vocabulary: Vocabulary):
        v = self.v = vocabulary
        self.sizes = np.array([len(p) for p in v.pieces])
        self.longest = int(self.sizes.max())
        self.power = np.array([pow(BASE, k, 1 << 64) for k in range(2 * self.longest + 1)], np.uint64)
        self.hashes = np.array([self._hash(p) for p in v.pieces], np.uint64)
        real = np.flatnonzero(self.sizes)
        keys = self.hashes[real] * MIX
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], real[order]
        # where the keys with the same first bits begin, and how many there are: mostly none
        bucket = (self.keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        self.bucket_sizes = np.bincount(bucket, minlength=1 << BUCKET_BITS).astype(np.uint8)
        self.bucket_starts = (np.cumsum(self.bucket_sizes, dtype=np.int64) - self.bucket_sizes).astype(np.int32)
        self.pairs = np.full(1 << CACHE_BITS, -1, np.int64)  # twice the pair, plus one if it stays apart
        self.joined = {a + b for p in v.pieces for a, b in zip(p, p[1:])}
        inner = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in v.pieces)
        lines = any("\n" in p and len(p) > 1 for p in v.pieces)
        self.words = re.compile("(?s).+" if inner or lines else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self._forget()

    @staticmethod
    def _hash(text: str) -> int:
        found = 0
        for c in text:
            found = (found * BASE + ord(c) + 1) % (1 << 64)
        return found

    def _forget(self) -> None:
        self.known = _Numbers()
        self.word_sizes, self.word_starts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.word_ids = np.zeros(0, np.int32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, or NONE."""
        found = np.full(keys.shape, NONE, np.int32)
        flat, keys = found.reshape(-1), keys.reshape(-1) * MIX
        bucket = (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        sizes = self.bucket_sizes[bucket]
        rows = np.flatnonzero(sizes)
        key, at, left = keys[rows], self.bucket_starts[bucket[rows]], sizes[rows]
        while len(rows):
            hit = self.keys[at] == key
            flat[rows[hit]] = self.ids[at[hit]]
            go = ~hit & (left > 1)
            rows, key, at, left = rows[go], key[go], at[go] + 1, left[go] - 1
        return found

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces ``a`` + ``b`` ends with exactly these two pieces.

        Goes back in time from the finished pieces: whenever the parts on both sides of the border
        could merge with each other before they merge with their own neighbours, the border falls.
        """
        v, ok = self.v, np.ones(len(a), bool)
        rows, a, b = np.arange(len(a)), a.copy(), b.copy()
        next_a, next_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            across = self._find(self.hashes[a] * self.power[self.sizes[b]] + self.hashes[b])
            when = np.where(across >= 0, v.rank[across], NEVER)
            falls = (when < next_a) & (when <= next_b)  # of equal merges, the leftmost comes first
            ok[rows[falls]] = False
            go = ~falls & ((v.left[a] >= 0) | (v.left[b] >= 0))
            rows, a, b, next_a, next_b = rows[go], a[go], b[go], next_a[go], next_b[go]
            undo_a = v.time[a] > v.time[b]
            next_a, next_b = np.where(undo_a, v.time[a], next_a), np.where(undo_a, next_b, v.time[b])
            a, b = np.where(undo_a, v.right[a], a), np.where(undo_a, b, v.left[b])
        return ok

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_stay_apart`` with a memory of pairs; anything may follow the start or an unknown character."""
        pair = a * len(self.sizes) + b
        slot = (pair * SLOT) >> (63 - CACHE_BITS) & ((1 << CACHE_BITS) - 1)
        known = self.pairs[slot]
        ok = (known & 1).astype(bool) | (a < 0)
        new = np.flatnonzero((known >> 1 != pair) & (a >= 0))
        if len(new):
            ok[new] = found = self._stay_apart(a[new], b[new])
            self.pairs[slot[new]] = 2 * pair[new] + found
        return ok

    def _search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over words of one length: the piece that ends at each position, and its length."""
        n, size, v = len(words), len(words[0]), self.v
        chars = np.array(words, f"<U{size}").view(np.uint32).reshape(n, size).T.astype(np.uint64)
        sums = np.zeros((size + 1, n), np.uint64)
        for k in range(size):
            sums[k + 1] = sums[k] * np.uint64(BASE) + chars[k] + np.uint64(1)
        # the piece of every length that begins at every position, or NONE
        pieces = {}
        for length in range(1, min(size, self.longest) + 1):
            found = self._find(sums[length:] - sums[:-length] * self.power[length])
            pieces[length] = np.where((found >= 0) & v.usable[found], found, NONE)
        total = np.zeros((size + 1, n))
        last, back = np.full((size + 1, n), NONE), np.ones((size + 1, n), np.int8)
        worst = v.scores.min() - 10.0
        for end in range(1, size + 1):
            best, is_open = np.full(n, -np.inf), np.ones(n, bool)
            for length in range(min(end, self.longest), 0, -1):
                start = end - length
                at = np.flatnonzero((pieces[length][start] >= 0) & is_open)
                piece = pieces[length][start, at].astype(np.int64)
                if v.merges:
                    fits = self._may_follow(last[start, at], piece)
                    at, piece = at[fits], piece[fits]
                    is_open[at] = False  # there is one way only
                if not len(at):
                    continue
                score = total[start, at] + (0 if v.merges else v.scores[piece])
                better = score > best[at]
                at, piece = at[better], piece[better]
                best[at], last[end, at], back[end, at] = score[better], piece, length
            lost = np.flatnonzero(np.isinf(best))
            last[end, lost], best[lost] = UNKNOWN, total[end - 1, lost] + worst
            total[end] = best
        return last, back

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each has."""
        sizes = np.array([len(w) for w in words])
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            step = max(1, CHARACTERS_AT_ONCE // int(size))
            for begin in range(0, len(rows), step):
                some = rows[begin:begin + step]
                last, back = self._search([words[i] for i in some])
                at, column = np.full(len(some), size), np.arange(len(some))
                while len(column):
                    piece = last[at, column]
                    odd = np.flatnonzero(piece == UNKNOWN)
                    plain = np.flatnonzero(piece >= 0)
                    parts.append((some[column[plain]], at[plain] * 8, piece[plain]))
                    for k in odd:  # an unknown character becomes the pieces of its bytes
                        coded = words[some[column[k]]][at[k] - 1].encode("utf-8", "replace")
                        parts.append((np.full(len(coded), some[column[k]]), at[k] * 8 + np.arange(len(coded)),
                                      self.v.byte_ids[list(coded)]))
                    at = at - back[at, column]
                    column, at = column[at > 0], at[at > 0]
        word, place, piece = (np.concatenate(x) for x in zip(*parts))
        return piece[np.lexsort((place, word))].astype(np.int32), np.bincount(word, minlength=len(words))

    def _split(self, text: str) -> list[str]:
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if max(map(len, words), default=0) > LONG_WORD:  # also cut where no piece has these two characters
            words = list(chain.from_iterable(self._cut(w) if len(w) > LONG_WORD else [w] for w in words))
        return words

    def _cut(self, word: str) -> list[str]:
        cuts = [0, *(k for k in range(1, len(word)) if word[k - 1:k + 1] not in self.joined), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has. Null texts have none."""
        ids, counts, some, size = [], [], [], 0
        for k, text in enumerate(texts):
            some.append(text or "")
            size += len(some[-1])
            if size >= TEXT_AT_ONCE or k == len(texts) - 1:
                found, each = self._encode_some(some)
                ids.append(found)
                counts.append(each)
                some, size = [], 0
        return (np.concatenate(ids), np.concatenate(counts)) if ids else (np.zeros(0, np.int32), np.zeros(0, np.int64))

    def _encode_some(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > WORDS_KEPT:
            self._forget()
        known, met = self.known, len(self.known)
        codes, sizes = [], []
        for text in texts:
            words = self._split(text)
            sizes.append(len(words))
            codes.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        if len(known) > met:
            new_ids, new_sizes = self._encode_words(list(known)[met:])
            starts = len(self.word_ids) + np.cumsum(new_sizes) - new_sizes
            self.word_ids = np.r_[self.word_ids, new_ids]
            self.word_sizes, self.word_starts = np.r_[self.word_sizes, new_sizes], np.r_[self.word_starts, starts]
        code = np.concatenate(codes)
        text = np.repeat(np.arange(len(texts)), sizes)
        each = np.bincount(text, self.word_sizes[code], len(texts)).astype(np.int64)
        return _gather(self.word_ids, self.word_starts[code], self.word_sizes[code]), each

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of ``counts`` ids each. Bytes that form no character become U+FFFD."""
        ends, piece = np.r_[0, np.cumsum(counts)], self.v.texts.__getitem__
        texts = (b"".join(map(piece, ids[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(ends, ends[1:]))
        return [t[1:] if t[:1] == " " else t for t in texts]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``data[start:start + size]`` one after another."""
    if not len(starts):
        return data[:0]
    return data[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every row: the ids of the whole text, and the text they stand for.

    Null and empty texts have no ids and decode to an empty text; repeated rows are encoded alike;
    other columns are ignored.
    """
    # A Python worker keeps what is broadcast, and with it the codec that its first task makes. The
    # size is that of the vocabulary.
    shared = documents.sparkSession.sparkContext.broadcast({"vocabulary": vars(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "codec" not in kept:
            kept["codec"] = Codec(Vocabulary(**kept["vocabulary"]))
        codec = kept["codec"]
        for batch in batches:
            for start, size in _portions(batch.column("text")):
                part = batch.slice(start, size)
                ids, counts = codec.encode(part.column("text").to_pylist())
                ends = np.r_[0, np.cumsum(counts)].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(ids)),
                     pa.array(codec.decode(ids, counts), pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids array<int>, decoded string")


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``TEXT_AT_ONCE`` bytes of text each."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = (np.cumsum(sizes) - sizes) // TEXT_AT_ONCE
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]]) if len(run) else np.zeros(0, int)
    return zip(starts.tolist(), np.diff(np.r_[starts, len(run)]).tolist())
