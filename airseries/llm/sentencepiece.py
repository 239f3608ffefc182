"""SentencePiece encoding and decoding with a best-score segmentation."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airseries.llm.batches import by_bytes
from airseries.session import ensure_on_executors

BATCH_BYTES = 1 << 20
SPACE = "▁"  # stands for a space inside pieces
#: Words whose segmentation a worker remembers; the memory is emptied when full.
REMEMBERED = 400_000


class PieceCoder:
    """Encodes texts into piece ids and back, exactly.

    An Aho-Corasick automaton over all pieces reports, at every position, each piece that ends there
    (it follows the output links).  One pass over these relaxes the best score up to each position.
    Characters outside the vocabulary become byte pieces.  Pieces never span a space after another
    character, so a text is segmented word by word, and frequent words only once.

    Merge-based models store merge ranks, not probabilities.  Their scores become logarithms of
    Zipf probabilities, so that few and frequent pieces win.
    """

    def __init__(self, model: str):
        import ahocorasick
        import sentencepiece

        vocab = sentencepiece.SentencePieceProcessor(model_file=model)
        size = vocab.get_piece_size()
        scores = [vocab.get_score(i) for i in range(size)]
        ranks = all(score == int(score) for score in scores)
        self.byte: dict[int, int] = {}
        self.pieces: list[str] = [""] * size
        self.automaton = ahocorasick.Automaton()
        for i in range(size):
            piece = vocab.id_to_piece(i)
            if vocab.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
            elif not (vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_unused(i)):
                if re.search(f"[^{SPACE}]{SPACE}", piece):
                    raise ValueError(f"piece {i} spans a space after another character")
                self.pieces[i] = piece.replace(SPACE, " ")
                score = -math.log(2 - scores[i]) - math.log(math.log(size)) if ranks else scores[i]
                self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.characters = {piece for piece in self.automaton if len(piece) == 1} - {SPACE} | {" "}
        lines = not any("\n" in piece for piece in self.pieces)  # then no piece reaches over a line's end
        self.word = re.compile(" *[^ \n]+|\n| +" if lines else " *[^ ]+| +")
        self.bytes_back = {i: bytes([b]) for b, i in self.byte.items()}
        self.words: dict[str, list[int]] = {}

    def segment(self, word: str) -> list[int]:
        """The piece ids of the best segmentation of one word of known characters; the first of equals wins."""
        best = [0.0] + [-math.inf] * len(word)
        back = [None] * (len(word) + 1)
        for last, found in self.automaton.iter(word):
            score = best[last + 1 - found[0]] + found[1]
            if score > best[last + 1]:
                best[last + 1] = score
                back[last + 1] = found
        ids, end = [], len(word)
        while end:
            length, _, piece = back[end]
            ids.append(piece)
            end -= length
        ids.reverse()
        return ids

    def word_ids(self, word: str) -> list[int]:
        """Piece ids of a word with its spaces before it.  The space sign itself is only kept apart as bytes."""
        if self.characters.issuperset(word):
            return self.segment(word.replace(" ", SPACE))
        ids: list[int] = []
        for known, run in groupby(word, self.characters.__contains__):
            text = "".join(run)
            ids += self.segment(text.replace(" ", SPACE)) if known else [self.byte[b] for b in text.encode()]
        return ids

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text; a space is put before it, as the models expect."""
        if not text:
            return []
        known = self.words
        if len(known) > REMEMBERED:
            known.clear()
        words = self.word.findall(f" {text}")
        for word in set(words).difference(known):
            known[word] = self.word_ids(word)
        ids = list(chain.from_iterable(map(known.__getitem__, words)))
        if len(text) > 100 * len(words):  # very long words are large to keep
            known.clear()
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space that encoding put before it."""
        if self.bytes_back.keys().isdisjoint(ids):
            return "".join(map(self.pieces.__getitem__, ids))[1:]
        return b"".join(self.bytes_back.get(i) or self.pieces[i].encode() for i in ids).decode()[1:]


@lru_cache(maxsize=1)
def _coder(model: str) -> PieceCoder:
    return PieceCoder(model)


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode every text into piece ids and check that decoding gives back the text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``model`` is a SentencePiece model
    file that every executor can read, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR
    names.  A null text has null ids and 0 pieces; an empty one has an empty array.

    Returns ``doc_id``, ``ids``, ``n_pieces`` and ``round_trip`` (true unless decoding differs).
    """
    ensure_on_executors(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for batch in by_bytes(batches, BATCH_BYTES):
            texts = batch.column("text").to_pylist()
            ids = [None if text is None else coder.encode(text) for text in texts]
            columns = [
                batch.column("doc_id"),
                pa.array([own if own is None else np.array(own, np.int32) for own in ids], pa.list_(pa.int32())),
                pa.array([len(own or ()) for own in ids], pa.int64()),
                pa.array([own is None or coder.decode(own) == text for own, text in zip(ids, texts)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_pieces", "round_trip"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, n_pieces long, round_trip boolean")
