"""Fast whole-text encoding with a tokenizers file.

White space always separates tokens, and so does the end of a run of letters
before a punctuation mark. A text can therefore be cut at both, and every distinct
piece encoded once. Words repeat so often that this saves most of the library's
work; the ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

# Pieces given to the library as one string.
TOGETHER = 64
# Texts looked up at once: their pieces then stay in the processor's cache.
TEXTS = 64
# Remembered pieces of a generation, at about 240 bytes each; two generations are held.
MAX_PIECES = 200_000
# Latin letters: those of ASCII, and U+00C0 to U+00FF without the signs for times and division.
LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
_OTHERS = rb"\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]"
PLAIN = re.compile(rb" (?:[A-Za-z]+|" + _OTHERS + rb")++")
# A piece ends before white space, and between one of these letters and an ASCII mark.
PIECE = re.compile(rb"\s*+(?:[A-Za-z\x80-\xFF]++(?:(?=[!-/:-@\[-`{-~])(?:(?<=[A-Za-z])|(?<=" + _OTHERS
                   + rb"))|\S*+)|\S++)|\s+")


class PlainWords:
    """Encodes words of a blank and Latin letters without preparing their text each time.

    A tokenizer changes such words letter by letter before it looks up their tokens.
    The changes are found once, on the alphabet; `usable` tells whether they are of that kind.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer(tokenizer.model)  # shares the vocabulary
        self._tokenizer.pre_tokenizer = WhitespaceSplit()

        def prepared(text: str) -> str:
            if tokenizer.normalizer:
                text = tokenizer.normalizer.normalize_str(text)
            if tokenizer.pre_tokenizer:
                found = tokenizer.pre_tokenizer.pre_tokenize_str(text)
                text = found[0][0] if len(found) == 1 else ""
            return text

        self._start = prepared(" a")[:-1]
        self._letters = {ord(letter): prepared(f" {letter}")[len(self._start):] for letter in LETTERS}
        mark = self._tokenizer.encode(",", add_special_tokens=False).ids
        self._mark = mark[0] if len(mark) == 1 else None
        self.usable = self._mark is not None and " " not in self._start and prepared(
            f" {LETTERS}") == self._start + LETTERS.translate(self._letters)

    def encode(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word. A comma, which no word holds, parts them."""
        groups = []
        for i in range(0, len(words), TOGETHER):
            text = b"".join(words[i:i + TOGETHER]).decode().translate(self._letters)
            groups.append(text[1:].replace(" ", f" , {self._start}").join((self._start, " ,")))
        for found in self._tokenizer.encode_batch_fast(groups, add_special_tokens=False):
            ids = np.array(found.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(ids == self._mark)).tolist()
            content = ids.tobytes()
            yield from (content[low:high] for low, high in zip([0, *(end + 4 for end in ends)], ends))


class TextEncoder:
    """Encodes texts to the ids that the library itself gives for them.

    Pieces are remembered in two generations. A full one becomes the old one, and
    the one before it is forgotten but for pieces seen again since, so memory is
    bounded and frequent words stay.
    """

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        # A task has one core; the library's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._plain = PlainWords(self._tokenizer)
        self._max = max_pieces
        self._known: dict[bytes, bytes | None] = {}
        self._old: dict[bytes, bytes | None] = {}
        self._odd = False

    @property
    def vocabulary(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for found in self._tokenizer.encode_batch(texts, add_special_tokens=False):
            yield np.array(found.ids, dtype="<u4").tobytes()

    def _learn(self, new: set[bytes]) -> None:
        """Remember the ids of new pieces, encoded many to a call."""
        again = new & self._old.keys()
        self._known.update((piece, self._old[piece]) for piece in again)
        new = new - again
        if self._plain.usable:
            plain = [piece for piece in new if PLAIN.fullmatch(piece)]
            self._known.update(zip(plain, self._plain.encode(plain)))
            new.difference_update(plain)
        joined, alone = [], []
        for piece in new:
            text = piece.decode()
            if text[-1].isspace() and not piece.isspace():
                # Ends in white space that could join the run after it.
                self._known[piece] = None
                self._odd = True
            elif piece[:1].isspace() and not piece.isspace():
                joined.append((piece, text))
            else:  # the first or last of a text
                alone.append((piece, text))
        self._known.update(zip((p for p, _ in alone), self._ids([t for _, t in alone])))
        groups = [joined[i:i + TOGETHER] for i in range(0, len(joined), TOGETHER)]
        found = self._tokenizer.encode_batch(["".join(t for _, t in g) for g in groups], add_special_tokens=False)
        for group, encoded in zip(groups, found):
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
            starts = np.fromiter(chain.from_iterable(encoded.offsets), dtype=np.int64)[::2]
            cuts = (4 * np.searchsorted(starts, np.cumsum([0, *(len(t) for _, t in group)]))).tolist()
            for (piece, _), low, high in zip(group, cuts, cuts[1:]):
                self._known[piece] = ids[low:high]

    def encode(self, texts: list[str | None], end_id: int | None = None) -> list[np.ndarray]:
        """The ids of whole texts (null: none), `end_id` appended to each if given."""
        end = [] if end_id is None else [np.uint32(end_id).tobytes()]
        return [np.frombuffer(b"".join(ids + end), dtype="<u4")
                for i in range(0, len(texts), TEXTS) for ids in self._pieces(texts[i:i + TEXTS])]

    def _pieces(self, texts: list[str | None]) -> Iterator[list[bytes]]:
        """The ids of each text, piece by piece."""
        if len(self._known) > self._max:
            self._old, self._known = self._known, {}
        # Special tokens may stand anywhere in a text, so such texts are encoded as they are.
        whole = [bool(t) and any(s in t for s in self._special) for t in texts]
        rows = [[] if apart else PIECE.findall((t or "").encode()) for t, apart in zip(texts, whole)]
        if new := set(chain.from_iterable(rows)).difference(self._known):
            self._learn(new)
        for text, apart, row in zip(texts, whole, rows):
            ids = list(map(self._known.__getitem__, row))
            yield list(self._ids([text])) if apart or self._odd and None in ids else ids


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, shared by all its tasks."""
    return TextEncoder(path)
