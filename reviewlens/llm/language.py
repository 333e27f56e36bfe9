"""Language identification by the probability of a text over all its segmentations.

A fixed public vocabulary of word pieces is shared by all languages; only the
probability of each piece differs. A word's probability in a language is the
sum over every way to cut it into pieces, found by a forward pass over the
word's bytes, and a text's is the product over its words.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.features import fixed_sample
from reviewlens.llm.words import SYMBOLS, Words, WordTable, byte_codes, mix, place_power, portions

#: Texts that the piece probabilities are fitted on at most, and passes over them.
SAMPLE, PASSES = 6_000, 3
#: Longest piece in bytes, the chance of a byte outside the vocabulary, and the
#: length from which words are scored in consecutive parts.
LONGEST, STRAY, PART = 16, 1e-4, 64
NOT_LETTERS = SYMBOLS | ((np.arange(256) >= 48) & (np.arange(256) < 58))
_MARK = "▁".encode()  # the vocabulary's sign for the start of a word


def read_pieces(path: str) -> np.ndarray:
    """Sorted hashes of the ordinary pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    whole = Words(pa.array(pieces), lower=False, separators=np.zeros(256, bool))
    return np.unique(whole.hashes[whole.ends - whole.starts <= LONGEST])


class Segmenter:
    """Sums over all segmentations of words, for all languages at once."""

    def __init__(self, pieces: np.ndarray, chances: np.ndarray):
        self.pieces = pieces
        #: One row per piece and language; the last row is for strings that are no piece.
        self.chances = np.vstack([chances, np.zeros((1, chances.shape[1]))])

    def _places(self, block: np.ndarray) -> list[np.ndarray]:
        """Per length, the piece that starts at each byte of equally long words."""
        codes, sums, out = byte_codes(block), 0, []
        for size in range(1, min(LONGEST, block.shape[1]) + 1):
            width = block.shape[1] - size + 1
            sums = (sums[:, :width] if size > 1 else 0) + codes[:, size - 1:] * place_power(size - 1)
            keys = mix(sums)
            at = np.minimum(np.searchsorted(self.pieces, keys), len(self.pieces) - 1)
            out.append(np.where(self.pieces[at] == keys, at, len(self.pieces)))
        return out

    def _forward(self, places: list[np.ndarray], n: int) -> np.ndarray:
        ahead = np.zeros((n + 1, len(places[0]), self.chances.shape[1]))
        ahead[0] = 1
        for end in range(1, n + 1):
            for size in range(1, min(LONGEST, end) + 1):
                chance = self.chances[places[size - 1][:, end - size]]
                ahead[end] += ahead[end - size] * (np.maximum(chance, STRAY) if size == 1 else chance)
        return ahead

    def _blocks(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words, or their parts, of equal length: (number of the word, bytes)."""
        by_size: dict[int, list] = {}
        for i, word in enumerate(words):
            word = _MARK + word.decode(errors="replace").lower().encode()
            for low in range(0, len(word), PART):
                by_size.setdefault(min(PART, len(word) - low), []).append((i, word[low:low + PART]))
        for size, found in by_size.items():
            for low in range(0, len(found), 4096):
                owner, parts = zip(*found[low:low + 4096], strict=True)
                yield np.array(owner), np.frombuffer(b"".join(parts), np.uint8).reshape(-1, size)

    def logs(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), self.chances.shape[1]))
        for owner, block in self._blocks(words):
            np.add.at(out, owner, np.log(self._forward(self._places(block), block.shape[1])[-1]))
        return out

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in words that occur ``counts`` times per language."""
        out = np.zeros_like(self.chances)
        for owner, block in self._blocks(words):
            places, n = self._places(block), block.shape[1]
            ahead = self._forward(places, n)
            back = np.zeros_like(ahead)
            back[n] = counts[owner] / ahead[n]
            for start in range(n - 1, -1, -1):
                for size in range(1, min(LONGEST, n - start) + 1):
                    place = places[size - 1][:, start]
                    chance = self.chances[place]
                    if size == 1:
                        chance = np.maximum(chance, STRAY)
                    used = chance * back[start + size]
                    back[start] += used
                    used = used * ahead[start]
                    for k in range(out.shape[1]):
                        out[:, k] += np.bincount(place, used[:, k], minlength=len(out))
        return out[:-1]


def fit_segmenter(texts: pa.Array, langs: list[str], pieces: np.ndarray, passes: int = PASSES) -> dict:
    """Piece probabilities per language by expectation maximisation, from equal ones on."""
    names = sorted(set(langs))
    words = Words(texts, separators=NOT_LETTERS)
    keys, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    lang = np.repeat(np.searchsorted(names, langs), words.counts) if names else np.empty(0, np.int64)
    counts = np.bincount(place * max(1, len(names)) + lang, minlength=len(keys) * len(names)).reshape(len(keys), len(names))
    often = np.flatnonzero(counts.sum(axis=1) > 1)  # words seen once say little and take most of the time
    spelled = [words.word(i) for i in first[often]]
    chances = np.full((len(pieces), len(names)), 1 / len(pieces))
    for _ in range(passes if spelled and names else 0):
        used = Segmenter(pieces, chances).expected(spelled, counts[often].astype(float)) + 0.1
        chances = used / used.sum(axis=0)
    return {"names": names, "pieces": pieces, "chances": chances}


def language_model(docs: DataFrame, vocabulary: str, sample: int = SAMPLE) -> bytes:
    """Fit on at most ``sample`` rows of ``docs`` that have a text and a lang."""
    pieces = read_pieces(vocabulary)
    docs = docs.select("doc_id", "text", "lang")
    ids = fixed_sample(docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id"),
                       sample).select(F.col("doc_id").alias("_id"))
    rows = docs.join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).where("lang is not null").select("lang", "text")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(b.column("lang").to_pylist(), b.column("text")) for b in batches]
        texts = pa.chunked_array([t for _, t in table], pa.string()) if table else pa.array([], pa.string())
        model = pickle.dumps(fit_segmenter(texts, [x for lang, _ in table for x in lang], pieces))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])
    ordered = rows.repartition(1).sortWithinPartitions("lang", F.xxhash64("text"))
    row = ordered.mapInArrow(fit, "model binary").first()
    return bytes(row[0]) if row else pickle.dumps(fit_segmenter(pa.array([], pa.string()), [], pieces))


class _Identifier:
    def __init__(self, model: dict):
        self.names = [*model["names"], "und"]
        self.segmenter = Segmenter(model["pieces"], model["chances"])
        self.table = WordTable(self._add, self._clear, limit=3_000_000)
        self._clear()

    def _clear(self) -> None:
        self.logs, self.used = np.empty((1 << 12, len(self.names) - 1), np.float32), 0

    def _add(self, words: list[bytes]) -> np.ndarray:
        while self.used + len(words) > len(self.logs):
            self.logs = np.concatenate([self.logs, np.empty_like(self.logs)])
        rows = np.arange(self.used, self.used + len(words))
        self.logs[rows] = self.segmenter.logs(words)
        self.used += len(words)
        return rows

    def identify(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        words = Words(column, separators=NOT_LETTERS)
        rows = self.table.rows_of(words)
        sums = np.concatenate([np.zeros((1, self.logs.shape[1])), np.cumsum(self.logs[rows], axis=0, dtype=float)])
        logs = np.diff(sums[words.bounds], axis=0)
        if not logs.shape[1]:
            return ["und"] * len(column), np.zeros(len(column))
        chance = np.exp(logs - logs.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        lettered = np.array([any(map(str.isalpha, t or "")) for t in column.to_pylist()], bool)
        score = np.where(lettered, chance[np.arange(len(best)), best], 0.0)
        return [self.names[k] if known else "und" for k, known in zip(best, lettered, strict=True)], score


def identify(docs: DataFrame, model: bytes) -> DataFrame:
    """Language of every text: doc_id, lang_pred and score, one row per row of ``docs``.

    ``score`` is the chance of that language among those learned. Null texts
    and texts without a letter are ``und`` with score 0, as are all texts where
    no language was learned. Ties go to the first language by name.
    """
    state: dict = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = state.get("tool") or state.setdefault("tool", _Identifier(pickle.loads(model)))
        for batch in portions(batches):
            names, score = tool.identify(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
