"""Byte-level BPE encoding of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

# A space between two non-space characters always starts a new pre-token, so
# the text on either side of it can be encoded separately.
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


#: Words that an encoder remembers unless told otherwise, in about 200 MB.
MAX_WORDS = 1_200_000
#: Longer stretches without a space are not worth remembering.
MAX_WORD_LENGTH = 64


def _byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + k for k, b in enumerate(hidden)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as the tokenizer file's own library does, without special tokens.

    Byte-level BPE never merges across pre-tokens, so a text's ids are those
    of its words in a row. Words seen before come from a memory of about
    ``max_words`` entries, which starts afresh when full, and which forgets
    what is longer than words are, such as a paragraph in a language without
    spaces; that changes the speed, never the ids. Special-token strings inside a text are ordinary
    text.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._characters = _byte_characters()
        self._space = chr(self._characters[0x20])
        self._known: dict[str, bytes] = {}
        self.max_words = max_words

    def _ids(self, word: str) -> bytes:
        if word.isalpha():  # a single pre-token, which needs no search for others
            if word.isascii():
                written = self._space + word
            else:
                written = self._space + word.encode().decode("latin-1").translate(self._characters)
            return array("I", [t.id for t in self._model.tokenize(written)]).tobytes()
        text = word[1:] if word[0] == " " else word if word[0] == "\n" else " " + word
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    @staticmethod
    def _words(text: str) -> list[str]:
        """``text`` cut where the ids can be cut.

        A word stands for itself and the space before it. One that follows a
        line break starts with it, and one that follows nothing with a space.
        """
        if " ".join(text.split()) == text.replace("\n", " "):
            words = text.replace("\n", " \n").split(" ")
        else:  # runs of white space stay whole
            words = _WORD_BREAK.split(text)
        words[0] = " " + words[0]
        return words

    def _learn(self, words: set[str]) -> None:
        known = self._known
        for w in words:
            if w[-1] in ",." and w[-2:-1].isalpha():
                for part in (w[:-1], " " + w[-1]):
                    if part not in known:
                        known[part] = self._ids(part)
                known[w] = known[w[:-1]] + known[" " + w[-1]]
            elif w not in known:
                known[w] = self._ids(w)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text (null: none) as little-endian unsigned 32-bit integers."""
        known = self._known
        for k in range(0, len(texts), 64):
            split = [self._words(t) if t else [] for t in texts[k : k + 64]]
            if len(known) > self.max_words:
                known.clear()
            if new := {w for words in split for w in words if w not in known}:
                self._learn(new)
            for words in split:
                yield b"".join(map(known.__getitem__, words))
            for w in new:
                if len(w) > MAX_WORD_LENGTH:
                    known.pop(w, None)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str, max_words: int = MAX_WORDS) -> TextEncoder:
    """The Python worker's encoder for a tokenizer file; it stays loaded between tasks, each of which sets ``max_words``."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    _encoders[path].max_words = max_words
    return _encoders[path]
