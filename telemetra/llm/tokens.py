"""Token ids of whole texts, from a public tokenizer file.

Both supported kinds of tokenizer never join characters across the start of a
run of white space, nor a letter with a full stop or comma after it. A text can
therefore be encoded word by word, each word with the white space before it, and
words seen before are looked up, not computed.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice

from tokenizers import Tokenizer

#: The characters of Unicode's White_Space property.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORD = re.compile(f"[{_SPACE}]*+[A-Za-z]++(?=[.,])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")
_WORD_START = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LETTERS = "".join(chr(c) for c in range(256) if chr(c).isalpha() and chr(c) not in "ªµº")
#: A piece is a word without the space before it. These signs begin pieces that
#: follow a line break, and pieces that stand for themselves.
_NEWLINE, _BARE = "\0", "\1"
#: Letters with up to three ASCII signs after them, but no apostrophe: it can begin an ending like 's.
_PLAIN = re.compile(f"([{_NEWLINE}{_BARE}]?)([{_LETTERS}]+)([!-&(-/:-@\\[-`{{-~]{{0,3}})").fullmatch


def _written(piece: str) -> str:
    """The text that a piece stands for."""
    if piece[:1] == _BARE:
        return piece[1:]
    return "\n" + piece[1:] if piece[:1] == _NEWLINE else " " + piece


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    At most about ``max_words`` words are remembered, and none longer than
    ``max_length`` characters, so memory stays bounded on any text.
    """

    def __init__(
        self,
        path: str,
        max_words: int = 600_000,
        max_length: int = 60,
        slice_chars: int = 1_000_000,
    ):
        self._tokenizer = Tokenizer.from_file(path)
        # How the model spells each letter, and the start of a word.
        self._spelled = {ord(letter): self._form(letter) for letter in _LETTERS}
        self._start = self._form(" a").removesuffix(self._form("a"))
        self._newline = self._ids(["\n"])[0]
        self._signs = {"": b""}
        self._known: dict[str, bytes] = {}
        self._max_words = max_words
        self._max_length = max_length
        self._slice_chars = slice_chars

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _form(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
        return "".join(part for part, _ in parts)

    def encode(self, text: str | None) -> bytes:
        return b"".join(self._encode_slice(part) for part in self._slices(text or ""))

    def _slices(self, text: str) -> Iterator[str]:
        """Cut a very long text where white space starts."""
        start = 0
        while len(text) - start > self._slice_chars:
            cut = _WORD_START.search(text, start + self._slice_chars)
            if not cut:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def _encode_slice(self, text: str) -> bytes:
        if _NEWLINE in text or _BARE in text:
            return self._ids([text])[0]
        if any(gap in text for gap in ("  ", "\n\n", " \n", "\n ")):
            pieces = [word[1:] if word[0] == " " else _BARE + word for word in _WORD.findall(text)]
        else:
            pieces = (_BARE + text.replace("\n", " " + _NEWLINE)).split(" ")
        known = self._known
        unseen = set(pieces).difference(known)
        self._learn(unseen)
        encoded = b"".join(map(known.__getitem__, pieces))
        for piece in unseen:
            if len(piece) > self._max_length:
                del known[piece]
        if len(known) > self._max_words:
            # Common words are met first, so the older half is worth keeping.
            self._known = dict(islice(known.items(), self._max_words // 2))
        return encoded

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of ``pieces``; plain words skip the tokenizer's own splitting."""
        model, known, others = self._tokenizer.model, self._known, []
        for piece in pieces:
            if plain := _PLAIN(piece):
                before, word, signs = plain.groups()
                ids = None if before else known.get(word)
                if ids is None:
                    found = model.tokenize(("" if before else self._start) + word.translate(self._spelled))
                    ids = array("I", [token.id for token in found]).tobytes()
                if before == _NEWLINE:
                    ids = self._newline + ids
                if signs not in self._signs:
                    self._signs[signs] = self._ids([signs])[0]
                known[piece] = ids + self._signs[signs]
            else:
                others.append(piece)
        if others:
            known.update(zip(others, self._ids(list(map(_written, others))), strict=True))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it, and its words, from task to task.

    Spark already runs a task on every core. The tokenizers library's own threads would only
    wait for each other over the few new words of a text, so they are off unless asked for.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
