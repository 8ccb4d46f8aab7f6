"""Exact token counts of a unigram tokenizer without building the tokens."""

from __future__ import annotations

import os
from sys import getsizeof

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from starmart.sources.tables import read_table

#: Marks the start of a word in a piece vocabulary.
SPACE = "▁"
#: How much less than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Bytes of words that a worker remembers the counts of.
REMEMBERED = 100_000_000


class PieceCounter(dict):
    """How many pieces the best-scoring segmentation of a word has, by word.

    ``pieces`` are (text, score) pairs. A text is cut before every space mark,
    and one is put in front if it has none there. An automaton lists the
    pieces that end at each character, longest first, and of equally good
    segmentations the one found first stays, as unigram tokenizers do. A
    character that is no piece scores below all pieces. It counts its UTF-8
    bytes if the vocabulary has a piece for every byte, and otherwise a run
    of such characters counts one.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.held = 0
        self.automaton = ahocorasick.Automaton()
        for text, score in pieces:
            if text:
                self.automaton.add_word(text, (len(text), score))
        self.automaton.make_automaton()
        known = {text for text, _ in pieces}
        self.bytes = all(f"<0x{b:02X}>" in known for b in range(256))
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        self.held += getsizeof(word)
        self[word] = n = self._segment(SPACE + word)
        return n

    def _segment(self, text: str) -> int:
        ends: list[list] = [[] for _ in range(len(text) + 1)]
        for last, piece in self.automaton.iter(text):
            ends[last + 1].append(piece)
        scores, counts, unknown = [0.0], [0], [False]
        for end in range(1, len(text) + 1):
            best, start, single = None, 0, False
            for length, score in ends[end]:
                total = scores[end - length] + score
                if best is None or total > best:
                    best, start = total, end - length
                single |= length == 1
            if not single and (best is None or scores[end - 1] + self.unknown > best):
                best = scores[end - 1] + self.unknown
                size = len(text[end - 1].encode()) if self.bytes else not unknown[end - 1]
                counts.append(counts[end - 1] + size)
                unknown.append(True)
            else:
                counts.append(counts[start] + 1)
                unknown.append(False)
            scores.append(best)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; 0 for NULL and empty texts."""
        if not text:
            return 0
        words = text.replace(" ", SPACE).split(SPACE)
        return sum(map(self.__getitem__, words if words[0] else words[1:]))


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


_COUNTERS: dict[int, PieceCounter] = {}


def token_count(docs: DataFrame, pieces: list[tuple[str, float]], text_col: str = "text") -> Column:
    """Number of tokens of a text column under a unigram vocabulary; 0 for NULL and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    key = hash(tuple(pieces))

    @pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = PieceCounter(shared.value)
        return pd.Series([_COUNTERS[key].count(t) for t in texts], dtype="int64")

    return counted(text_col)


def counted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens in every document, with the pieces and scores of the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", token_count(docs, pieces).alias("n_tokens"))
