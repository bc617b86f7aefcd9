"""Exact token ids of whole texts, from a tokenizer file, at word-cache speed.

A byte-level BPE tokenizer never merges across a single space that stands
between two other characters, so a text can be cut there and each word encoded
once.  Words come back from a bounded cache; unknown ones are encoded by the
tokenizers library, many in one call.
"""

from __future__ import annotations

import codecs
import os
import re
from itertools import accumulate, chain, compress, count, repeat
from operator import is_

import numpy as np

ID = np.dtype("<u4")
# Two blanks around a space, or a blank before a final space: cutting at every
# space would part a run of blanks, which the tokenizer takes together.
_BLANK_RUN = re.compile(r"\s \s|\s \Z")
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
# Latin letters, then at most one full stop or comma: at most two pre-tokens.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,]?)")
# The byte-level alphabet: printable bytes stand for themselves, the others for
# the characters from U+0100 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHER = iter(range(256, 512))
_ALPHABET = "".join(chr(b if b in _PRINTABLE else next(_OTHER)) for b in range(256))
_NEW_LINE = _ALPHABET[10]
_LOADED: dict[str, "WordCachedTokenizer"] = {}


class WordCachedTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    max_words bounds the cache.  Once half of it is full it is put aside, and words
    still in use move to a new half, so rare words make room.  Results do not depend on
    it.  Words over max_word_chars are never kept.
    """

    def __init__(self, definition: str, max_words: int = 1_200_000, max_word_chars: int = 60):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        # The same model for words that are already cut and in its own alphabet.
        self._word_tokenizer = Tokenizer.from_str(definition)
        self._word_tokenizer.pre_tokenizer = pre_tokenizers.Split(_NEW_LINE, "removed")
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._marks = dict(zip(["", ".", ","], self._encode(["", ".", ","])))
        self._max_words = max_words
        self._max_word_chars = max_word_chars
        vocab = self._tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocab.values()) + 1
        self._opens_word = np.zeros(self.size, bool)
        self._opens_word[[i for token, i in vocab.items() if token.startswith("Ġ")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, ID).tobytes() for e in found]

    def _cut(self, ids: np.ndarray, words: list[str]) -> dict[str, bytes]:
        """The ids of words encoded together, each of which a space opens; else nothing."""
        cuts = 4 * np.flatnonzero(self._opens_word[ids])
        if len(cuts) != len(words):
            return {}
        data, ends = ids.tobytes(), [*cuts[1:].tolist(), 4 * len(ids)]
        return dict(zip(words, map(data.__getitem__, map(slice, cuts.tolist(), ends))))

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """ids of each word with the space before it.

        Letters go straight to the library's BPE model; all other words take its
        whole path.  Many are encoded in one call where none holds blanks of its own.
        """
        known, out, plain, rest = self._words, {}, [], []
        split = {w: m.groups() for w in words if (m := _PLAIN_WORD.fullmatch(w))}
        stems = [s for s in {s for s, _ in split.values()} if s not in known]
        for at in range(0, len(stems), 100):
            part = stems[at:at + 100]
            letters = codecs.charmap_decode(
                (" " + "\n ".join(part)).encode(), "strict", _ALPHABET)[0]
            found = self._word_tokenizer.encode_batch_fast([letters], add_special_tokens=False)
            out.update(self._cut(np.array(found[0].ids, ID), part))
        for w, (stem, mark) in split.items():
            if mark:
                out[w] = (out.get(stem) or known[stem]) + self._marks[mark]
        for w in words:
            if w not in split:
                (plain if w and w == w.strip() and " " not in w else rest).append(w)
        for at in range(0, len(plain), 50):
            part = plain[at:at + 50]
            found = self._cut(np.frombuffer(self._encode([" " + " ".join(part)])[0], ID), part)
            out.update(found)
            rest += () if found else part
        out.update(zip(rest, self._encode([" " + w for w in rest])))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the library gives them without special tokens added."""
        cut = [_WORD_GAP.split(t) if _BLANK_RUN.search(t) else t.split(" ") for t in texts]
        firsts = self._encode([words.pop(0) for words in cut])
        flat = list(chain.from_iterable(cut))
        ids = list(map(self._words.get, flat))
        unknown = list(compress(count(), map(is_, ids, repeat(None))))
        missing = list(map(flat.__getitem__, unknown))
        found = {w: self._older[w] for w in set(missing) if w in self._older}
        found |= self._learn([w for w in set(missing) if w not in found])
        for at, word in zip(unknown, missing):
            ids[at] = found[word]
        self._words.update(found)
        for word in found:
            if len(word) > self._max_word_chars:
                del self._words[word]
        if len(self._words) > self._max_words // 2:
            self._older, self._words = self._words, {}
        ends = list(accumulate(map(len, cut)))
        return [first + b"".join(ids[end - len(words):end])
                for first, words, end in zip(firsts, cut, ends)]


def tokenizer(definition: str) -> WordCachedTokenizer:
    """The tokenizer of this process, built once per definition and kept between tasks."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = WordCachedTokenizer(definition)
    return _LOADED[definition]


def load_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the byte-level one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()
