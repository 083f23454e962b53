"""Token ids of whole texts, with words remembered between texts.

Tokenizers split a text into words before they merge anything, and a single
space or newline between two other characters always ends a word.  A text can
therefore be encoded piece by piece, and each worker keeps the ids of the
pieces it has seen.  Many texts are cut together, so that each different piece
is looked up once.  The ids equal those of encoding every text at once.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces remembered by a worker, about 200 bytes each.
_CACHED_PIECES = 1_000_000
#: Bytes of text cut together, and new words given to the model at once.
_TEXT_BYTES, _NEW_WORDS = 2 << 20, 64
#: Marks that never share a word with the letters before them.
_MARKS = ",.;:?!*#$%&"


class _SpaceAtEdge(Exception):
    """A piece begins or ends with white space, so its text is not cut here."""


#: Stands for a letter that is not one word, in what the model sees.
_NOT_A_WORD = "\uffff"


class _Letters(dict):
    """Code point -> what the model sees of the letter, after normalising and splitting.

    A space stays, so that many words can be mapped in one string.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({ord(" "): " "})
        self.normal, self.split = tokenizer.normalizer, tokenizer.pre_tokenizer

    def shown(self, letters: str) -> str:
        text = self.normal.normalize_str(letters) if self.normal else letters
        words = self.split.pre_tokenize_str(text)
        return words[0][0] if len(words) == 1 else _NOT_A_WORD

    def __missing__(self, code: int) -> str:
        self[code] = found = self.shown(chr(code))
        return found


class _Pieces(dict):
    """piece -> ids (little-endian uint16) of the piece behind ``before``, a space or nothing."""

    def __init__(self, tokenizer: Tokenizer, before: str, line_starts: _Pieces | None = None):
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.line_starts = self if line_starts is None else line_starts
        self.letters = _Letters(tokenizer)
        self.shown_before = self.letters.shown(before + "a").removesuffix(self.letters.shown("a"))
        self.opens = np.zeros(1 << 16, bool)  # whether the token with this id begins a piece
        if self.shown_before:
            self.opens[[token_id for token, token_id in tokenizer.get_vocab().items()
                        if token.startswith(self.shown_before)]] = True

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}H", *ids)

    def word(self, piece: str) -> bytes:
        """Ids of a piece of letters, which is one word, straight from the model."""
        shown = piece.translate(self.letters)
        if _NOT_A_WORD in shown or not is_normalized("NFC", piece):
            return self.encode(self.before + piece)
        ids = [token.id for token in self.model.tokenize(self.shown_before + shown)]
        return struct.pack(f"<{len(ids)}H", *ids)

    def learn(self, words: list[str]) -> None:
        """Remember those of the words that are letters, if the model can tell joined words apart."""
        if len(self) > _CACHED_PIECES:
            self.clear()
        if not self.shown_before:
            return
        words = [word for word in set(words) if word not in self and word.isalpha()
                 and (word.isascii() or is_normalized("NFC", word))]
        for first in range(0, len(words), _NEW_WORDS):
            some = words[first:first + _NEW_WORDS]
            shown = f" {' '.join(some)}".translate(self.letters).replace(" ", self.shown_before)
            if _NOT_A_WORD in shown:
                continue
            ids = np.array([token.id for token in self.model.tokenize(shown)], "<u2")
            begins = np.flatnonzero(self.opens[ids])
            # With fewer, a token reaches over two words; they are then encoded one by one.
            if len(begins) == len(some):
                packed, ends = ids.tobytes(), [*(2 * begins[1:]).tolist(), 2 * len(ids)]
                self.update(zip(some, map(packed.__getitem__, map(slice, [0, *ends], ends))))

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _SpaceAtEdge
        if len(self) > _CACHED_PIECES:
            self.clear()
        letters = piece.rstrip(_MARKS)
        if not letters.isalpha():
            found = self.encode(self.before + piece)
        elif letters == piece:
            found = self.word(piece)
        else:  # letters and the marks after them are separate words
            return self[letters] + self.line_starts[piece[len(letters):]]
        self[piece] = found
        return found


class TextEncoder:
    """Encodes texts with one tokenizer file, without adding special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        self.starts = _Pieces(self.tokenizer, "")
        self.pieces = _Pieces(self.tokenizer, " ", self.starts)
        self.newline = self.starts.encode("\n")

    def __call__(self, text: str | None) -> np.ndarray:
        """Ids of a text as uint16; none for NULL."""
        return next(self.each(pa.array([text], pa.string())))

    def each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every text, in order."""
        rows = max(1, len(texts) * _TEXT_BYTES // max(1, texts.nbytes))
        for first in range(0, len(texts), rows):
            yield from self._together(texts[first:first + rows])

    def _together(self, texts: pa.Array) -> list[np.ndarray]:
        # Every line, the first too, gets a newline before it and is a piece's start.
        nothing, newline = (pa.scalar(c, pa.large_string()) for c in ("", "\n"))
        lines = pc.binary_join_element_wise(
            nothing, pc.replace_substring(texts.cast(nothing.type), "\n", " \n"), newline,
            null_handling="replace")
        cut = pc.split_pattern(lines, " ")
        pieces = cut.flatten().dictionary_encode()
        found = self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(found, pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], "<i8")[cut.offsets.to_numpy()] // 2
        uncut = set((np.searchsorted(cut.offsets, np.flatnonzero(ids.is_null()), "right") - 1).tolist())
        packed = np.frombuffer(ids.buffers()[2] or b"", "<u2")
        skipped = len(self.newline) // 2
        return [np.frombuffer(self.starts.encode(texts[row].as_py() or ""), "<u2") if row in uncut
                else packed[begin + skipped:end]
                for row, (begin, end) in enumerate(zip(ends.tolist(), ends[1:].tolist()))]

    def _ids(self, pieces: list[str]) -> list[bytes | None]:
        """Ids of different pieces; None where white space at an edge forbids the cut."""
        found = list(map(self.pieces.get, pieces))
        new = [at for at, ids in enumerate(found) if ids is None]
        words = [pieces[at].rstrip(_MARKS) for at in new]
        self.pieces.learn(words)
        for at, word in zip(new, words):
            piece, ids = pieces[at], self.pieces.get(word)
            if ids is not None and word == piece:
                found[at] = ids
            elif ids is not None and word.isalpha():
                found[at] = ids + self.starts[piece[len(word):]]
            else:
                try:
                    # A single newline between other characters is a word of its own.
                    found[at] = (self.newline + self.starts[piece[1:]] if piece[:1] == "\n"
                                 else self.pieces[piece])
                except _SpaceAtEdge:
                    pass
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one $TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
