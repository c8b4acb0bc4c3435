"""Token ids of whole texts, with a cache of the ids of each distinct word.

White space never belongs to a token of the supported tokenizers, so the ids
of a text are those of its white-space-separated words in a row. Most words
are common ones, and a lookup is many times faster than encoding them again.
The cache only saves time: the ids are those the tokenizers library gives.
"""

from __future__ import annotations

import json
import os
import re
import zlib

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

CACHED_WORDS = 600_000
"""Distinct words a Python worker remembers before it starts afresh (about 100 MB)."""

TOKENIZER_FILE = "word_bpe_49k.json"

# Lower-case ASCII letters, and the letters of the Latin-1 and Latin Extended
# blocks, which are letters in every Unicode version and already composed.
_LATIN_WORD = re.compile("[a-zß-öø-ɏ]+")


def tokenizer_path(path: str | None = None) -> str:
    """`path`, or the default vocabulary in the folder that $TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's file (a few MB whatever the corpus) for the executors,
    which need no copy of their own."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def id_type(path: str | None = None) -> str:
    """The numpy type of the ids that `WordEncoder` gives: two bytes if they suffice."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return WordEncoder(file.read()).dtype.str


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes texts (UTF-8 bytes) to arrays of ids, word by word."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._ids: dict[bytes, bytes] = {}
        self._letters = _byte_letters()
        parts = json.loads(definition)
        steps = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
        self._folds_case = steps == ["NFC", "Replace", "Lowercase"]

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _latin_word(self, word: bytes) -> bytes | None:
        """Ids of a word of Latin letters, which is one unit for the model: no
        need to run the slow splitting rules on it."""
        if not word.isalpha():
            text = word.decode("utf-8").lower()
            if not _LATIN_WORD.fullmatch(text):
                return None
            word = text.encode()
            text = "".join(map(self._letters.__getitem__, word))
        else:
            text = word.decode("ascii").lower()
        return self._pack([t.id for t in self._model.tokenize(text)])

    def _learn(self, word: bytes) -> bytes:
        """Ids of a word that is not in the cache."""
        ids = None
        if self._folds_case:
            ids = self._latin_word(word)
            if ids is None and word[-1:] in b".,":
                stem = word.rstrip(b".,")
                if stem and (ids := self._latin_word(stem)) is not None:
                    ids += self._lookup(word[len(stem):])
        if ids is None:
            ids = self._pack(self._tokenizer.encode(word.decode("utf-8"),
                                                    add_special_tokens=False).ids)
        self._ids[word] = ids
        return ids

    def _lookup(self, word: bytes) -> bytes:
        return self._ids.get(word) or self._learn(word)

    def encode(self, text: bytes) -> np.ndarray:
        if len(self._ids) > CACHED_WORDS:
            self._ids.clear()
        # "<|" may begin a special token, whose case matters.
        if self._folds_case and b"<|" not in text:
            text = text.lower()
        words = text.split()
        found = list(map(self._ids.get, words))
        if None in found:
            found = [ids if ids is not None else self._lookup(word)
                     for ids, word in zip(found, words)]
        return np.frombuffer(b"".join(found), self.dtype)


_encoders: dict[int, WordEncoder] = {}


def word_encoder(definition: Broadcast) -> WordEncoder:
    """This Python worker's encoder for a broadcast tokenizer, made once."""
    text = definition.value
    key = zlib.crc32(text.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(text)
    return _encoders[key]


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False))
