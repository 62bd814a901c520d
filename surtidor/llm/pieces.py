"""Segment text into SentencePiece pieces, sharing work between words with a common prefix.

A normalised text splits into marked words: no piece reaches across the start
of a word mark. The distinct new words of a chunk are sorted, which is the
depth-first order of their trie; the forward table of a word's prefix is kept
on a stack, so each trie node is computed once for all words below it.

The table of a prefix depends on its model type:

* unigram: the best score of any segmentation and its last piece (Viterbi);
* BPE: the last piece of the prefix's merge result. A piece sequence is the
  merge result exactly when every adjacent pair is the merge result of its own
  text, so the last piece follows from the tables of shorter prefixes.

The last pieces lead back from the end of a finished word to its start, so memory
grows with a word's length, however long a text runs on without a space.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

MARK = "▁"
# Answers kept about which piece may follow which; beyond that they are worked out anew.
MOST_JOINS = 1_000_000
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
# The same, cut further between Latin letters and anything else: "▁word," and "▁word." then share their table.
_RUNS = re.compile(f"{MARK}*[{_LATIN}]+|{MARK}*[^{MARK}{_LATIN}]+|{MARK}+")


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Byte-pair merges of a short text: best-scored pair first, leftmost among equals."""
    parts, never = list(text), -float("inf")
    gains = [scores.get(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
    while gains and (best := max(gains)) > never:
        i = gains.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del gains[i]
        if i:
            gains[i - 1] = scores.get(parts[i - 1] + parts[i], never)
        if i < len(gains):
            gains[i] = scores.get(parts[i] + parts[i + 1], never)
    return parts


class Segmenter:
    """Splits marked words into the pieces of one model.

    ``scores`` maps each ordinary piece to its score; ``bpe`` tells the model
    type; ``codes`` gives the bytes to store for a piece. A character without a
    piece becomes a part of its own.
    """

    def __init__(self, scores: dict[str, float], bpe: bool, codes: Callable[[str], bytes]) -> None:
        self.scores, self.bpe, self.codes = scores, bpe, codes
        self.unknown = min(scores.values(), default=0.0) - 10.0
        # Length of the longest piece that ends in two given characters.
        self.reach: dict[str, int] = {}
        for piece in scores:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 2))
        self.known = {piece: codes(piece) for piece in scores}
        # For each piece, the pieces it was asked to follow and whether both stay as they are.
        self.follows: dict[str, dict[str, bool]] = {piece: {} for piece in scores}
        self.asked = 0

    def _stays(self, before: str, piece: str) -> bool:
        """Whether merging the text of two pieces (or of one, after '') gives just these pieces."""
        self.asked += 1
        if self.asked > MOST_JOINS:
            for follows in self.follows.values():
                follows.clear()
            self.asked = 0
        stays = merged(before + piece, self.scores) == [p for p in (before, piece) if p]
        self.follows.setdefault(piece, {})[before] = stays
        return stays

    def _by_merges(self, word: str, start: int, lasts: list) -> None:
        """Append the last piece of each prefix longer than ``start``.

        Exactly one piece fits each prefix, so the likely ones are tried first:
        the last piece grown by the new character, then the shortest pieces.
        """
        follows_of, known, reach, last = self.follows, self.known, self.reach, lasts[-1]
        for end in range(start + 1, len(word) + 1):
            begin = end - 1 - len(last)
            piece = last + word[end - 1]
            follows = follows_of.get(piece)
            stays = follows is not None and follows.get(lasts[begin])
            if stays is None:
                stays = self._stays(lasts[begin], piece)
            if not stays:
                begin, least = end, end - reach.get(word[end - 2 : end] if end > 1 else word[:1], 1)
                while not stays:
                    begin -= 1
                    if begin < least:
                        raise ValueError(f"no merge result for {word[:end]!r}")
                    piece = word[begin:end]
                    follows = follows_of.get(piece)
                    if follows is None:
                        if begin < end - 1:
                            continue
                        follows, known[piece] = follows_of.setdefault(piece, {}), self.codes(piece)
                    stays = follows.get(lasts[begin])
                    if stays is None:
                        stays = self._stays(lasts[begin], piece)
            last = piece
            lasts.append(piece)

    def _by_score(self, word: str, start: int, lasts: list, best: list) -> None:
        """Append the last piece and the best score of each prefix longer than ``start``."""
        for end in range(start + 1, len(word) + 1):
            top, last = -float("inf"), word[end - 1]
            for begin in range(max(0, end - self.reach.get(word[max(0, end - 2) : end], 1)), end):
                piece = word[begin:end]
                score = self.scores.get(piece, self.unknown if begin == end - 1 else None)
                if score is not None and best[begin] + score > top:
                    top, last = best[begin] + score, piece
            lasts.append(last)
            best.append(top)

    def _packed(self, end: int, lasts: list) -> bytes:
        """The packed pieces of the prefix of length ``end``, found from its last piece back."""
        parts = []
        while end:
            piece = lasts[end]
            parts.append(self.known.get(piece) or self.codes(piece))
            end -= len(piece)
        parts.reverse()
        return b"".join(parts)

    def segment(self, words: Iterable[str]) -> dict[str, bytes]:
        """The packed pieces of every word."""
        out: dict[str, bytes] = {}
        lasts, best, last = [""], [0.0], ""
        for word in sorted(set(words)):
            shared, most = 0, min(len(word), len(last))
            while shared < most and word[shared] == last[shared]:
                shared += 1
            del lasts[shared + 1 :], best[shared + 1 :]
            if self.bpe:
                self._by_merges(word, shared, lasts)
            else:
                self._by_score(word, shared, lasts, best)
            out[word], last = self._packed(len(word), lasts), word
        return out


class PieceCodec:
    """Encodes texts to piece ids and back for one SentencePiece model file.

    Packed ids of seen words are kept. Beyond ``most_words`` words, those not met
    again while as many others are collected are forgotten.
    """

    def __init__(self, model: bytes, most_words: int = 200_000) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, ids = self.library, range(self.library.vocab_size())
        ordinary = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in ordinary}
        scores = {lib.id_to_piece(i): lib.get_score(i) for i in ordinary}
        self.byte_ids = [i for i in ids if lib.is_byte(i)]
        # TrainerSpec.model_type: a BPE model scores its pieces by merge order, in whole negative steps.
        bpe = all(float(s).is_integer() for s in scores.values())
        self.segmenter = Segmenter(scores, bpe, lambda piece: np.array(self._ids_of(piece), np.int32).tobytes())
        self.most_words, self.packed, self.older = most_words, {}, {}
        self.words = _RUNS if all(_RUNS.fullmatch(piece) for piece in scores) else _WORDS
        self.piece_bytes = [b"" if lib.is_control(i) else bytes([self.byte_ids.index(i)]) if lib.is_byte(i) else lib.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        self.adds_space = lib.normalize("a").startswith(MARK)

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.library.unk_id()]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids (int32) of every text."""
        split = [self.words.findall(self.library.normalize(text)) for text in texts]
        if len(self.packed) > self.most_words:
            self.older, self.packed = self.packed, {}
        new = set().union(*split) - self.packed.keys()
        again = new & self.older.keys()
        self.packed.update((word, self.older[word]) for word in again)
        self.packed.update(self.segmenter.segment(new - again))
        return [np.frombuffer(b"".join(map(self.packed.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        text = b"".join(map(self.piece_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.adds_space and text.startswith(" ") else text
