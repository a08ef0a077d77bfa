"""Token ids of whole texts, as packed little-endian 32-bit integers.

Tokenizers of the kind used here fold case and never join characters across
white space, so the ids of a text are the ids of its words put together.  Words repeat a
lot; remembering them makes encoding many times faster than encoding each
text anew, with the same ids.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

from ledgerflow.llm.worker_memory import keep_one

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Beginning with the mark itself makes these many times faster than beginning with the letter.
_FULL_STOP = re.compile(rb"\.(?<=[A-Za-z]\.)(?=\s|$)")
_COMMA = re.compile(rb",(?<=[A-Za-z],)(?=\s|$)")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class WordEncoder:
    """Encodes texts with one tokenizer file and remembers up to ``keep`` words.

    Once full, further words are encoded each time they occur, so memory
    stays bounded and the ids stay the same.
    """

    def __init__(self, path: str, keep: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        found: dict[bytes, bytes] = {}
        # A word of letters is one unit to the tokenizer, so many of them can be encoded as
        # one text and cut after each token that ends a word.
        plain = [w for w in words if w.decode("utf-8", "replace").isalpha()]
        if plain:
            ids = np.array(self._ids([b" ".join(plain)])[0], "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(plain):
                packed, cuts = ids.tobytes(), [0, *(ends * 4).tolist()]
                found = {w: packed[a:b] for w, a, b in zip(plain, cuts, cuts[1:])}
        rest = [w for w in words if w not in found]
        found.update(zip(rest, (np.array(ids, "<u4").tobytes() for ids in self._ids(rest))))
        return found

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [t.decode("utf-8", "replace") for t in texts]
        return [e.ids for e in self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)]

    @staticmethod
    def _units(text: bytes) -> list[bytes]:
        """Parts that the tokenizer keeps apart: words, and a full stop or comma that closes one."""
        if b"<|" not in text:  # special tokens depend on case, all else does not
            text = text.lower()
        return _COMMA.sub(b" ,", _FULL_STOP.sub(b" .", text)).split()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text; null is an empty text."""
        split = [self._units(t or b"") for t in texts]
        new = [w for w in set(chain.from_iterable(split)) if w not in self.known]
        fresh = self._encode_words(new) if new else {}
        room = self.keep - len(self.known)
        if len(fresh) <= room:
            self.known.update(fresh)
            look = self.known.__getitem__
        else:
            if room > 0:
                self.known.update(dict(list(fresh.items())[:room]))
            known = self.known

            def look(word):
                return known[word] if word in known else fresh[word]
        return [b"".join(map(look, words)) for words in split]


def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that its words outlive a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return keep_one(("words", path), lambda: WordEncoder(path))


def slices(column, most_bytes: int = 8_000_000):
    """Cut an Arrow column of binary texts into lists of about ``most_bytes`` bytes, with their first row."""
    part, size, first = [], 0, 0
    for i, value in enumerate(column):
        text = value.as_py()
        part.append(text)
        size += len(text or b"")
        if size >= most_bytes:
            yield first, part
            part, size, first = [], 0, i + 1
    if part:
        yield first, part
