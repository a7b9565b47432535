"""Token ids of whole texts, with each distinct word encoded once.

The tokenizers this works with never join characters across white space, so a
text's ids are those of its words, one after another. Words repeat far more
often than texts do: every worker keeps the ids of the words it has seen and
hands only new ones to the tokenizer, many at a time.
"""

from __future__ import annotations

import functools
import gc
import os
import re
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

SPACES = bytes.maketrans(b"\n\r\t", b"   ")
MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"  # they never join the letters before them
LATIN = [chr(code) for code in (*range(0x61, 0x7B), *range(0xC0, 0x180)) if chr(code).isalpha()]
KEPT_WORDS = 125_000  # words of a generation; a worker remembers two of them, so that frequent words are never forgotten
KEPT_LENGTH = 64  # longer words are encoded each time
ID_BYTES = 4


class WordEncoder:
    """Encodes texts, given as UTF-8, to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # What the tokenizer does to plain letters decides which shortcuts give its own ids.
        self.folds = self._parts("ABCXYZ,") == ["abcxyz", ","]
        alone = {letter: self._parts(letter) for letter in LATIN}
        self.letters: dict[int, str] = {ord(letter): parts[0] for letter, parts in alone.items() if len(parts) == 1}
        known = re.escape("".join(map(chr, self.letters)))
        self.simple = re.compile(f"([{known}]+)([{re.escape(MARKS.decode())}]*)").fullmatch if known else lambda text: None
        self.ids = [number.to_bytes(ID_BYTES, "little") for number in range(self.tokenizer.get_vocab_size())]
        self.words: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}
        probe = "Ab c,\td. Ée\n1x"
        if self.encode([probe.encode()])[0] != self._plain(probe):
            raise ValueError(f"{path} joins characters across white space; its texts can't be encoded word by word")

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        collecting = gc.isenabled()
        gc.disable()  # words and ids hold no cycles, and looking for some among so many takes a fifth of the time
        try:
            return self._encode(texts)
        finally:
            if collecting:
                gc.enable()

    def _encode(self, texts: Iterable[bytes]) -> list[bytes]:
        split = [(text.lower() if self.folds else text).translate(SPACES).split(b" ") for text in texts]
        used = set().union(*split)
        if len(self.words) > KEPT_WORDS:
            self.words, self.older = {b"": b""}, self.words
        self.words.update([(word, self.older[word]) for word in (used - self.words.keys()) & self.older.keys()])
        new = used - self.words.keys()
        long = {word for word in new if len(word) > KEPT_LENGTH}
        self._learn(new - long)
        if not long:
            return [b"".join(map(self.words.__getitem__, words)) for words in split]
        ids = {word: self._plain(word.decode()) for word in long}
        return [b"".join([ids[word] if word in ids else self.words[word] for word in words]) for words in split]

    def _parts(self, text: str) -> list[str]:
        """The pieces that the tokenizer's model gets of a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _plain(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        if not self.folds:
            return self._learn_together(sorted(words))
        ids, tokenize, marked, rest = self.ids, self.tokenizer.model.tokenize, [], set()
        for word in words:
            match = self.simple(word.decode())
            if not match:
                rest.add(word)
                continue
            letters, marks = match.groups()
            if marks:
                stem, end = word[:-len(marks)], word[-len(marks):]  # marks have a byte each
                marked.append((word, stem, end))
                if end not in self.words:
                    rest.add(end)
                if stem in self.words:
                    continue
                word = stem
            # The letters reach the model as one piece.
            self.words[word] = b"".join([ids[token.id] for token in tokenize(letters.translate(self.letters))])
        self._learn_together(sorted(rest))
        self.words.update([(word, self.words[stem] + self.words[end]) for word, stem, end in marked])

    def _learn_together(self, words: list[bytes]) -> None:
        """Encode many words as one text; each token's place tells which word it is from."""
        for first in range(0, len(words), 20_000):
            some = words[first:first + 20_000]
            texts = [word.decode() for word in some]
            encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            ids = np.asarray(encoding.ids, "<u4").tobytes()
            starts = np.cumsum([0] + [len(text) + 1 for text in texts])
            places = np.asarray([start for start, _ in encoding.offsets], np.int64)
            cuts = (np.searchsorted(places, starts) * ID_BYTES).tolist()
            self.words.update(zip(some, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
