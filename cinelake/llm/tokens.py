"""Token ids of whole texts, with the encodings of repeated words kept."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

#: A space between two white-space characters (or at the end after one): the tokenizer may join these.
_RUN = re.compile(r"\s (?=\s|$)")
_WORD_START = re.compile(r"(?<=\S)(?= )")
#: Longest piece, and number of pieces, whose ids are kept.
_LONGEST_KEPT, _MOST_KEPT = 48, 1_000_000
#: A word of Latin letters with marks after it; the tokenizer parts the two.
_PLAIN = re.compile(r"( ?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")


def _byte_name(byte: int) -> str:
    """The character that stands for a byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = lambda b: 33 <= b <= 126 or 161 <= b <= 255 and b != 173
    return chr(byte) if prints(byte) else chr(256 + sum(not prints(b) for b in range(byte)))


_SPACE = _byte_name(32)


class _Known(dict[str, bytes]):
    """Ids by piece; a new piece is encoded when it is looked up, and kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode
        self._long: list[str] = []

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._encode(piece)
        if len(piece) > _LONGEST_KEPT:
            self._long.append(piece)
        return ids

    def end_text(self) -> None:
        """Forget long pieces, and all if there are too many."""
        for piece in self._long:
            self.pop(piece, None)
        self._long.clear()
        if len(self) > _MOST_KEPT:
            self.clear()


class Encoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Such a tokenizer always starts a new token at a space that follows other
    text, so a text's ids are those of its pieces between such spaces, and each
    piece that comes again costs one look-up.  The name of an added token, such
    as that of the end of a text, becomes that token's id; it may span pieces, so
    the tokenizer gets texts with such a name whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known = _Known(self._encode)
        self._letters = {ord(c): "".join(map(_byte_name, c.encode())) for c in map(chr, range(192, 256))}

    def _encode(self, piece: str) -> bytes:
        if (word := _PLAIN.fullmatch(piece)) is None:
            before, line, after = piece.partition("\n")
            if line and _PLAIN.fullmatch(before) and _PLAIN.fullmatch(after):
                return self._known[before] + self._known[line] + self._known[after]
            return array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        space, letters, marks = word.groups()
        known = (self._known.get(space + letters) if marks else None) or array(
            "I", [t.id for t in self._tokenizer.model.tokenize((_SPACE if space else "") + (letters if letters.isascii() else letters.translate(self._letters)))]
        ).tobytes()
        if not marks:
            return known
        self._known[space + letters] = known
        return known + self._known[marks]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if any(name in text for name in self._added):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if _RUN.search(text):
            pieces = _WORD_START.split(text)
        else:
            first, *rest = text.split(" ")
            pieces = [first, *[" " + word for word in rest]]
        ids = b"".join(map(self._known.__getitem__, pieces))
        self._known.end_text()
        return ids


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; Python workers are used again, and so are the kept words."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
