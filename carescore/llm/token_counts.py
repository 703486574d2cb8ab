"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a word, and dynamic programming carries the best score and its
number of pieces from character to character (Viterbi without a back track).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.text import Memo, per_worker

#: Stands for a space inside pieces.
SPACE = "▁"
#: A character without a piece of its own scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


def load_pieces(model_path: str) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a SentencePiece model file, without its control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return tuple(
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )


class PieceCounter:
    """Counts the pieces of the best segmentation of a text.

    The best segmentation has the greatest sum of scores.  Where two are
    equal at a character, the one whose last piece starts first wins.  A
    character that no piece covers counts one token per UTF-8 byte.  Pieces
    must not reach over a space or a line break, so that every word can be
    segmented by itself and repeated words are segmented once.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                raise ValueError(f"piece {piece!r} reaches over a space or a line break")
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.of_word = Memo(self._count)

    def _count(self, word: str) -> int:
        word = word.replace(" ", SPACE)
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ending[end].append(match)
        scores, counts = [0.0], [0]
        for end, matches in enumerate(ending):
            best, count = None, 0
            single = False
            for length, score in sorted(matches, reverse=True):
                single |= length == 1
                start = end + 1 - length
                if best is None or scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
            if not single and (best is None or scores[end] + self.unknown > best):
                best, count = scores[end] + self.unknown, counts[end] + len(word[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.of_word.__getitem__, _WORD.findall(" " + text)))


_WORD = re.compile(r" *[^ \n]+|\n| +")


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens per document as (doc_id, n_tokens); one row per input row, 0 for an empty or NULL text.

    The vocabulary is read once, where the job is planned, and sent along
    with the tasks; its size doesn't depend on the documents.
    """
    pieces = load_pieces(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = per_worker(PieceCounter, pieces)
        for batch in batches:
            counts = [counter(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, "doc_id bigint, n_tokens bigint")
