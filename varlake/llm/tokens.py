"""Exact byte-level BPE encoding that remembers words it has seen.

A byte-level BPE tokenizer splits text into words before merging bytes, and
a word never reaches across the end of a run of non-blank characters.  So a
text may be cut before any blank that follows a non-blank character, the
parts encoded apart, and the ids joined: the result is what the tokenizer
gives for the whole text.  Most words repeat, so most parts are dictionary
look-ups, and the tokenizers library only sees new ones.
"""

from __future__ import annotations

import os
import string

import numpy as np
from tokenizers import Tokenizer

from varlake.llm.common import worker_memory

# The memory is dropped at this many words, which bounds it at roughly 300 MB a
# worker; longer words aren't kept.
REMEMBERED = 1_000_000
LONGEST_KEPT = 64

# A run of marks at the end of a word always forms a word of its own.
MARKS = string.punctuation


def tokenizer_text(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's definition, read where the job is submitted and sent along with it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """Character used for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves and the other bytes for
    the code points from 256 on, in byte order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class Words(dict):
    """Ids of words, each standing for itself with a blank before it."""

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise KeyError(word)  # can't be cut from what follows
        ids = self.encoder.part(" " + word)
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian id arrays, word by word."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.known = Words(self)
        self.stems: dict[str, bytes] = {}
        letters = byte_alphabet()
        self.spelling = {b: c for c, b in letters.items()}
        self.pieces = [b""] * size
        for token, i in self.tokenizer.get_vocab().items():
            self.pieces[i] = token.encode() if i in added else bytes(letters[c] for c in token)
        self.numbers = [str(i) for i in range(size)]

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """This worker's encoder for a definition, loaded once per process."""
        kept = worker_memory()
        if kept.get("encoder_for") != hash(definition):
            kept["encoder"], kept["encoder_for"] = cls(definition), hash(definition)
        return kept["encoder"]

    def _direct(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.dtype).tobytes() for e in found]

    def part(self, text: str) -> bytes:
        """Ids of a part that begins and ends where texts may be cut."""
        if not text:
            return b""
        lead, word = (" ", text[1:]) if text[0] == " " else ("", text)
        if len(word) <= LONGEST_KEPT:
            ids = self._letters(lead, word)
            if ids is None and word.count("\n") == 1 and word[0] != "\n":
                before, after = word.split("\n")
                parts = self._letters(lead, before), self._letters("", after)
                ids = None if None in parts else parts[0] + self._kept("\n") + parts[1]
            if ids is not None:
                return ids
        return self._direct([text])[0]

    def _letters(self, lead: str, word: str) -> bytes | None:
        """Ids of a word of letters and perhaps marks at its end; None for any other."""
        stem = word.rstrip(MARKS)
        if not stem.isalpha():
            return None
        ids = self._kept(lead + stem)
        return ids if len(stem) == len(word) else ids + self._kept(word[len(stem) :])

    def _kept(self, word: str) -> bytes:
        ids = self.stems.get(word)
        if ids is None:
            ids = self.stems[word] = self._merged(word)
        return ids

    def _merged(self, word: str) -> bytes:
        """Ids of one word as the pre-tokenizer cuts it."""
        spelled = word.encode().decode("latin-1").translate(self.spelling)
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], dtype=self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as the tokenizer gives them."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.stems.clear()
        if any(s in text for s in self.special):
            return self._direct([text])[0]
        first, *rest = text.split(" ")
        if not rest or not first or not first[-1].isspace():
            try:
                return b"".join([self.part(first), *map(self.known.__getitem__, rest)])
            except KeyError:
                pass
        # White space in runs: cut only where a blank follows another character.
        out, waiting = [], first
        for w in rest:
            if waiting and not waiting[-1].isspace():
                out.append(self.part(waiting))
                waiting = " " + w
            else:
                waiting += " " + w
        return b"".join([*out, self.part(waiting)])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")
