"""SentencePiece encoding and decoding by suffix-array matching.

The new words of a batch are laid end to end and their suffixes sorted. Every
vocabulary piece then finds all its occurrences as one range of that order, by
binary search. The occurrences are edges between text positions; sorted by where
they end, they are relaxed from left to right for all words at once.

For byte-pair models, a sequence of pieces is the model's encoding exactly when
each pair of neighbours would be encoded as those two pieces. So the edge kept
at a position is the one whose piece goes with the piece before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import free_name
from marquee.sources.tables import read_table

SPACE = "▁"
# Characters that fit into one number, at 21 bits each.
HEAD = 3
# Blanks, then what follows them: no piece has a blank after another character.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass
class PieceModel:
    """A byte-pair SentencePiece vocabulary: ``ranks`` gives each piece's merge order."""

    pieces: list[str]
    ranks: dict[str, int]
    byte_ids: list[int]

    def __post_init__(self):
        self.merges = Merges(self.ranks)

    @cached_property
    def encoder(self) -> PieceEncoder:
        """One encoder for all tasks of a worker, so that words are learnt once."""
        return PieceEncoder(self)


class Merges:
    """Which pieces can stand side by side, told from the order in which pieces are merged."""

    def __init__(self, ranks: dict[str, int]):
        self.count = len(ranks)
        self.left, self.right = np.full(self.count, -1), np.full(self.count, -1)
        self.whole = np.ones(self.count, bool)
        joined = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                a, b = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if a is not None and b is not None:
                    joined[a * self.count + b] = rank
            if len(piece) > 1:
                halves = last_halves(piece, ranks)
                self.whole[rank] = len(halves) == 2
                if len(halves) == 2:
                    self.left[rank], self.right[rank] = (ranks.get(h, -1) for h in halves)
        self.keys = np.array([*sorted(joined), 1 << 62])
        self.joined = np.array([joined.get(key, self.count) for key in self.keys.tolist()])

    def stay(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether the model leaves each pair of pieces as it is (``before`` is -1 where none comes before).

        The two pieces' merges are undone from the latest to the first. If the
        parts that then touch would have merged sooner, the pair never arises;
        of equal merges the leftmost comes first.
        """
        stays = self.whole[after]
        live = np.flatnonzero(stays & (before >= 0))
        a, b, limit = before[live], after[live], np.full(len(live), self.count)
        while len(live):
            keys = a * self.count + b
            at = np.searchsorted(self.keys, keys)
            clash = (self.keys[at] == keys) & (self.joined[at] < limit)
            stays[live[clash]] = False
            made_a, made_b = np.where(self.left[a] >= 0, a, -1), np.where(self.left[b] >= 0, b, -1)
            undo_a = made_a > made_b
            limit = np.where(undo_a, made_a, made_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a | (made_b < 0), b, self.left[b])
            more = ~clash & (np.maximum(made_a, made_b) >= 0)
            live, a, b, limit = live[more], a[more], b[more], limit[more]
        return stays


def last_halves(piece: str, ranks: dict[str, int]) -> list[str]:
    """Merge a piece's letters, best pair first, until two parts are left (or no pair merges)."""
    parts = list(piece)
    while len(parts) > 2:
        found = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = found.index(min(found))
        if found[at] == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece file (byte-pair model, byte fallback, texts taken as they are)."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    pieces = [p.piece for p in model.pieces]
    normal = [i for i, p in enumerate(model.pieces) if p.type == p.NORMAL]
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == p.BYTE]
    if (model.trainer_spec.model_type != model.trainer_spec.BPE or rules.name != "identity"
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or len(byte_ids) != 256
            or any(SPACE in pieces[i].lstrip(SPACE) for i in normal)):
        raise ValueError(f"{path} is not a byte-pair model with byte fallback over unchanged text")
    order = sorted(normal, key=lambda i: -model.pieces[i].score)
    return PieceModel(pieces, {pieces[i]: rank for rank, i in enumerate(order)}, byte_ids)


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the first ``depth`` characters (a power of two).

    As many characters as fit are packed into one number; then the names of
    neighbouring stretches are paired until they cover the depth.
    """
    size, names = 1, np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    while size < depth:
        bits = int(names.max()).bit_length()
        if 2 * bits > 62:
            names = np.unique(names, return_inverse=True)[1].astype(np.int64) + 1
            bits = int(names.max()).bit_length()
        after = np.zeros_like(names)
        after[:-size] = names[size:]
        names = (names << bits) | after
        size *= 2
    return np.argsort(names, kind="stable")


def packed_heads(letters: np.ndarray) -> np.ndarray:
    """Rows of ``HEAD`` characters, each as one number in the same order."""
    heads = np.zeros(len(letters), np.int64)
    for column in letters.T:
        heads = (heads << 21) | column
    return heads


class PieceEncoder:
    """Encodes texts; a worker keeps one, with the words and piece pairs it has met."""

    def __init__(self, model: PieceModel, cache_words: int = 400_000, pair_bits: int = 21):
        self.model, self.cache_words, self.pair_bits = model, cache_words, pair_bits
        self.words: dict[str, int] = {}
        self.store = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
        self.pairs, self.fits = np.full(1 << pair_bits, -1), np.zeros(1 << pair_bits, bool)
        self.names = list(model.ranks)
        index = {p: i for i, p in enumerate(model.pieces)}
        self.ids = np.array([index[p] for p in self.names])
        self.lengths = np.array([len(p) for p in self.names])
        self.depth = 1 << int(self.lengths.max() - 1).bit_length()
        self.letters = np.zeros((len(self.names), self.depth), np.int32)
        for row, name in zip(self.letters, self.names):
            row[: len(name)] = [ord(c) + 1 for c in name]
        self.heads = packed_heads(self.letters[:, :HEAD])
        self.heads_end = self.heads + (1 << 21 * np.maximum(HEAD - self.lengths, 0))

    def go_together(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours stays as it is; ``before`` is -1 at a word's start or an unknown letter."""
        keys = (before + 1) * len(self.names) + after
        slots = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.pair_bits)).astype(np.int64)
        fits, new = self.fits[slots], self.pairs[slots] != keys
        if new.any():
            asked, place = np.unique(keys[new], return_inverse=True)
            fits[new] = self.model.merges.stay(asked // len(self.names) - 1, asked % len(self.names))[place]
            self.pairs[slots[new]], self.fits[slots[new]] = keys[new], fits[new]
        return fits

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every piece: start positions and piece numbers."""
        order = sorted_suffixes(text, self.depth)
        padded = np.concatenate((text, np.zeros(self.depth, np.int32)))
        heads = packed_heads(sliding_window_view(padded, HEAD)[: len(text)])[order]
        bounds = [np.searchsorted(heads, self.heads), np.searchsorted(heads, self.heads_end)]
        long = np.flatnonzero((self.lengths > HEAD) & (bounds[0] < bounds[1]))
        letters, inside = self.letters[long], np.arange(self.depth) < self.lengths[long, None]
        ranges = [bound[long] for bound in bounds]
        for side, bound in enumerate(bounds):
            low, high = (r.copy() for r in ranges)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                seen = padded[order[middle][:, None] + np.arange(self.depth)]
                apart = np.where(inside[open_], seen - letters[open_], 0)
                first = apart[np.arange(len(apart)), (apart != 0).argmax(1)]
                below = (first < 0) | ((first == 0) & (side == 1))
                low[open_], high[open_] = np.where(below, middle + 1, low[open_]), np.where(below, high[open_], middle)
            bound[long] = low
        counts = bounds[1] - bounds[0]
        offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[np.repeat(bounds[0], counts) + offsets], np.repeat(np.arange(len(counts), dtype=np.int32), counts)

    def learn(self, words: list[str]) -> None:
        """Encode new words together and remember them."""
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths + 1) - lengths - 1
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int32) + 1
        text[starts + lengths] = 0
        place = np.arange(len(text)) - np.repeat(starts, lengths + 1)
        begin, piece = self.matches(text)
        end = begin + self.lengths[piece]
        known = np.zeros(len(text), bool)
        known[begin[self.lengths[piece] == 1]] = True
        strange = np.flatnonzero(~known & (text > 0))
        begin, end = np.concatenate((begin, strange)), np.concatenate((end, strange + 1))
        piece = np.concatenate((piece, np.full(len(strange), -1)))
        steps = place[begin] + end - begin
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        begin, end, piece = begin[order], end[order], piece[order]
        cuts = np.flatnonzero(np.diff(steps[order])) + 1
        last, back = np.full(len(text) + 1, -1), np.full(len(text) + 1, -1)
        for b, e, p in zip(np.split(begin, cuts), np.split(end, cuts), np.split(piece, cuts)):
            fits = (place[b] == 0) | (back[b] >= 0)
            b, e, p = b[fits], e[fits], p[fits]
            real = p >= 0
            keep = ~real
            keep[real] = self.go_together(np.where(place[b] == 0, -1, last[b])[real], p[real])
            last[e[keep]], back[e[keep]] = p[keep], b[keep]
        self.remember(words, starts, lengths, last, back, text)

    def remember(self, words: list[str], starts: np.ndarray, lengths: np.ndarray, last: np.ndarray,
                 back: np.ndarray, text: np.ndarray) -> None:
        """Follow the kept edges back from every word's end, and store the ids found."""
        stops, owners, found = starts + lengths, np.arange(len(words)), []
        while len(stops):
            piece, begin = last[stops], back[stops]
            plain = piece >= 0
            found.append((owners[plain], stops[plain] * 4, self.ids[piece[plain]]))
            for stop, owner in zip(stops[~plain].tolist(), owners[~plain].tolist()):
                code = chr(text[stop - 1] - 1).encode("utf-8", "replace")
                found.append((np.full(len(code), owner), stop * 4 - 3 + np.arange(len(code)) + 4 - len(code),
                              np.array([self.model.byte_ids[c] for c in code])))
            more = begin > starts[owners]
            stops, owners = begin[more], owners[more]
        owner, place, ids = (np.concatenate(x) for x in zip(*found))
        first, count, held = self.store
        counts = np.bincount(owner, minlength=len(words))
        self.words.update(zip(words, range(len(first), len(first) + len(words))))
        self.store = [np.concatenate((first, len(held) + np.cumsum(counts) - counts)), np.concatenate((count, counts)),
                      np.concatenate((held, ids[np.argsort(place)].astype(np.int32)))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text."""
        split = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > self.cache_words:
            self.words, self.store = {}, [x[:0] for x in self.store]
        new = list(set(chain.from_iterable(split)).difference(self.words))
        if new:
            self.learn(new)
        first, count, held = self.store
        sizes = [len(words) for words in split]
        at = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, sum(sizes))
        ends = np.cumsum(count[at])
        ids = held[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[at] - ends + count[at], count[at])]
        return np.split(ids, np.concatenate(([0], ends))[np.cumsum(sizes)[:-1]]) if texts else []


class PieceDecoder:
    """Turns piece ids back into text."""

    def __init__(self, model: PieceModel):
        self.parts = [p.replace(SPACE, " ").encode() if p in model.ranks else b"" for p in model.pieces]
        for value, at in enumerate(model.byte_ids):
            self.parts[at] = bytes([value])

    def decode(self, ids) -> str:
        text = b"".join(map(self.parts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def in_chunks(texts: pd.Series, size: int = 1_500_000) -> Iterator[list[str]]:
    """Whole texts (null as empty) in runs of about ``size`` characters, so that memory stays bounded."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text or "")
        held += len(chunk[-1])
        if held > size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``pieces`` (the text's piece ids) and ``exact`` (whether decoding them gives the text back).

    Ids equal those of the SentencePiece library, without begin and end marks.
    Null and empty texts have no pieces. A text that itself holds the blank
    mark (U+2581) decodes with a space there, so it is not ``exact``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.pandas_udf("pieces array<int>, exact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = sent.value.encoder, PieceDecoder(sent.value)
        for batch in batches:
            for texts in in_chunks(batch):
                pieces = encoder.encode(texts)
                exact = [decoder.decode(ids.tolist()) == text for text, ids in zip(texts, pieces)]
                yield pd.DataFrame({"pieces": pieces, "exact": exact})

    columns = [F.col(c) for c in docs.columns if c not in ("pieces", "exact")]
    encoded = free_name(docs, "encoded_text")
    return docs.select(*columns, encode("text").alias(encoded)).select(*columns, f"{encoded}.*")


def decode_texts(encoded: DataFrame, model_path: str, column: str = "text") -> DataFrame:
    """``encoded`` with the text of its ``pieces`` (null stays null)."""
    sent = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = PieceDecoder(sent.value)
        for batch in batches:
            yield pd.Series([None if ids is None else decoder.decode(ids.tolist()) for ids in batch], dtype=object)

    return encoded.withColumn(column, decode("pieces"))


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_all_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to the same text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, model_path or default_model()).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "exact", "pieces")
