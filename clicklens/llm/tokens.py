"""Token ids of whole texts, with each distinct word tokenized once.

Real text repeats its words, and a tokenizer that cannot join characters
across white space gives a word the same ids everywhere. Each worker keeps a table of the words
it has met; a text is then a series of look-ups.
"""

from __future__ import annotations

import os
import string

import numpy as np
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

#: Words that a table holds before it starts anew, which bounds its memory.
TABLE_WORDS = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Ids of a BPE tokenizer that lower-cases and drops white space, as
    little-endian unsigned 32-bit numbers. `definition` is its JSON text."""

    def __init__(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        self.tokenize = self.whole.model.tokenize
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(128, 256)}
        self.parts: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        if (known := self.parts.get(part)) is None:
            tokens = self.tokenize(part if part.isascii() else part.translate(self.letters))
            known = self.parts[part] = np.array([t.id for t in tokens], "<u4").tobytes()
        return known

    def _library(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of a text. Words of Western letters with punctuation behind are two
        independent parts; the library takes words of any other form and texts with other letters."""
        if len(self.words) > TABLE_WORDS:
            self.words, self.parts = {"": b""}, {"": b""}
        try:
            text.encode("latin-1")
            words, simple = text.lower().replace("\n", " ").split(" "), True
        except UnicodeEncodeError:
            words, simple = text.replace("\n", " ").split(" "), False
        table = self.words if simple else {}
        for word in set(words).difference(table):
            core = word.rstrip(string.punctuation)
            if simple and core.isalpha():
                table[word] = self._part(core) + self._part(word[len(core) :])
            else:
                table[word] = self._library(word)
        return b"".join(map(table.__getitem__, words))


class PieceTokenizer:
    """Encoding and decoding with a sentencepiece BPE model whose pieces hold
    white-space markers only in front. `model` is the content of its file."""

    MARK = "▁"

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(self.MARK in p.lstrip(self.MARK) for p in pieces):
            raise ValueError("pieces of this model can cross white space")
        self.mark = self.model.piece_to_id(self.MARK)
        self.chunks: dict[str, tuple[int, str, str]] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Adds the number of ids, the ids as text and the decoded text of new chunks."""
        if len(self.chunks) > TABLE_WORDS:
            self.chunks = {}
        chunks = [c for c in chunks if c not in self.chunks]
        encoded = self.model.encode([c[1:] for c in chunks], num_threads=1)
        marked = [[self.mark, *(i or [self.mark])] for i in encoded]
        for chunk, ids, text in zip(chunks, marked, self.model.decode(marked, num_threads=1)):
            self.chunks[chunk] = len(ids) - 1, str(ids[1:])[1:-1].replace(" ", ""), text

    @staticmethod
    def split(text: str) -> list[str]:
        """The words of a text, each with the white space in front of it; the
        tokenizer adds one space before the first. Space at the end is a word."""
        if not text:
            return []
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return [" " + w for w in text.split(" ")]
        words, space = [], " "
        for word in text.split(" "):
            if word:
                words.append(space + word)
            space = " " if word else space + " "
        return [*words, space[:-1]] if len(space) > 1 else words

    def round_trips(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text the number of its ids, the ids joined by commas, and the text
        decoded from them. Words new to the table are encoded together."""
        # The model marks white space with a character that texts can hold themselves.
        split = [self.split(t.replace(self.MARK, " ")) for t in texts]
        self._learn(list(set().union(*split)))
        found = [list(zip(*map(self.chunks.__getitem__, words))) or [(), (), ()] for words in split]
        return [(sum(n), ",".join(ids), "".join(decoded)[1:]) for n, ids, decoded in found]
