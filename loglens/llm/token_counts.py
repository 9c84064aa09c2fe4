"""Unigram token counts by dynamic programming over a shared trie.

A text's token count is the sum over its words.  Each task walks the trie of its
distinct words depth first, that is in sorted order: the scores reached after a
prefix stay on a stack and are used again by all words that share it, and each
word's end keeps its count for later texts.
"""

from __future__ import annotations

import math
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.common import CACHE_ENTRIES, map_texts, rows_with_text

MARK = "▁"


def piece_scores(model_path: str) -> dict[str, float]:
    """Log probabilities of a SentencePiece file's pieces by Zipf's law over their order.

    Rank files store merge ranks and no probabilities; a piece's frequency is
    close to inversely proportional to its rank.  Control and byte pieces are
    left out: unknown characters count as their UTF-8 bytes.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def count_words(words: set[str], scores: dict[str, float], longest: int) -> dict[str, int]:
    """Tokens in the best segmentation of each word, in one walk over their trie.

    Ties go to the longer last piece.  A character outside the vocabulary costs
    more than any piece and counts as its UTF-8 bytes.
    """
    unknown = min(scores.values(), default=0.0) - 10
    best, tokens, last, counts = [0.0], [0], "", {}
    for word in sorted(words):
        shared = sum(1 for _ in takewhile(lambda p: p[0] == p[1], zip(word, last)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, number = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, number = best[start] + score, tokens[start] + 1
            if word[end - 1] not in scores and best[end - 1] + unknown > top:
                top, number = best[end - 1] + unknown, tokens[end - 1] + len(word[end - 1].encode())
            best.append(top)
            tokens.append(number)
        counts[word], last = tokens[-1], word
    return counts


def count_tokens(docs: DataFrame, scores: dict[str, float], text: str = "text") -> DataFrame:
    """Words and unigram tokens of every whole text.

    Returns ``doc`` (a struct of the other input columns), ``n_words`` and
    ``n_tokens``.  Words are split at blanks and get the vocabulary's word mark
    in front.  Null, empty and blank texts have no tokens.
    """
    longest = max(map(len, scores), default=1)

    def make():
        known: dict[str, int] = {}

        def count(texts: list[bytes]) -> list[pa.Array]:
            split = [t.decode("utf-8", "replace").split() for t in texts]
            if len(known) > CACHE_ENTRIES:
                known.clear()
            fresh = set().union(*split).difference(known)
            if fresh:
                known.update((w[1:], n) for w, n in count_words({MARK + w for w in fresh}, scores, longest).items())
            return [pa.array(map(len, split), pa.int64()),
                    pa.array([sum(map(known.__getitem__, words)) for words in split], pa.int64())]
        return count

    return map_texts(rows_with_text(docs, text, keep_text=False).drop("row"), make, "n_words long, n_tokens long")
