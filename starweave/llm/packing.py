"""Packing documents into fixed windows by sum-of-squares online bin packing.

Each task packs the documents it reads, one at a time. Full windows of a long
document stand alone; its rest goes to the open window whose new fill level
keeps the sum of squared level counts smallest, which leaves no level crowded.
Windows still open at the end are filled up from each other by cutting, and
what is left over is split into sequences whose lengths are powers of two, so
that nothing is padded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tables import table

WINDOW = 2048
ID_BYTES = 4
_WORD_END = "</w>"  # closes every token that ends a word
KNOWN_WORDS = 500_000
# Letters whose lower case is a letter and doesn't depend on their neighbours (that of İ ends in a
# mark that joins the signs after it), then signs that start no contraction; or any other word.
_LETTERS_THEN_SIGNS = re.compile(r"^(?:([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?%$#&*()|/-]*)|.*)$", re.MULTILINE)
PIECES = ("doc_id long, start long, length long, token_bytes binary, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokens:
    """Token ids of a text as little-endian unsigned 32-bit integers.

    The vocabulary ignores case and splits texts at white space and between
    letters and other signs, so a text's ids are those of its words. Words met
    lately are remembered. Of a new one, letters and the signs after them are
    looked up apart; letters are encoded in lower case by the tokenizer's
    model alone, which spares its slow steps for other text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.of_letters = Tokenizer(self.tokenizer.model)
        self.of_letters.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}  # words known before ``known`` was last full
        self.parts: dict[str, bytes] = {}      # ids of letters and of signs
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def __call__(self, text: str) -> bytes:
        words = text.encode().split()  # bytes split at ASCII white space only
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > KNOWN_WORDS:
                self.known, self.earlier = {}, self.known
                if len(self.parts) > KNOWN_WORDS:
                    self.parts = {}
                new = set(words)
            met = {word for word in new if word in self.earlier}
            self.known.update((word, self.earlier[word]) for word in met)
            self._learn(list(new - met))
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        if not words:
            return
        split = [(letters.lower(), signs)
                 for letters, signs in _LETTERS_THEN_SIGNS.findall(b"\n".join(words).decode())]
        parts = self.parts
        self._learn_letters(list({letters for letters, _ in split if letters and letters not in parts}))
        for signs in {signs for _, signs in split}.difference(parts):
            parts[signs] = self._encode(signs, self.tokenizer).tobytes()
        for word, (letters, signs) in zip(words, split, strict=True):
            self.known[word] = (parts[letters] + parts[signs] if letters
                                else self._encode(word.decode(), self.tokenizer).tobytes())

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of lower-case letters in one go; the last token of each ends a word."""
        ids = self._encode(" ".join(words), self.of_letters)
        coded, start = ids.tobytes(), 0
        for word, end in zip(words, ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES).tolist(), strict=True):
            self.parts[word] = coded[start:end]
            start = end

    @staticmethod
    def _encode(text: str, tokenizer) -> np.ndarray:
        [encoded] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4")


@cache
def _word_tokens(path: str) -> WordTokens:
    """One encoder for all tasks of a Python worker."""
    return WordTokens(path)


class Packer:
    """Open windows of one task, counted by fill level."""

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)  # open windows at each level
        self.open: list[list[list]] = [[] for _ in range(window)]

    def add(self, piece: tuple, length: int) -> list[tuple] | None:
        """Place a piece shorter than a window; returns the window's pieces if that filled it."""
        # Moving a window from level h to h + length changes the sum of squares
        # by 2 * (n[h + length] - n[h] + 1); a new window by 2 * n[length] + 1;
        # filling one up takes it out of the count, by 1 - 2 * n[h].
        n = self.levels
        change = 2 * (n[length:] - n[:self.window - length + 1] + 1)
        change[0] = 2 * n[length] + 1
        change[-1] = 1 - 2 * n[self.window - length]
        change[1:][n[1:self.window - length + 1] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        pieces = []
        if level:
            pieces = self.open[level].pop()
            n[level] -= 1
        pieces.append(piece)
        level += length
        if level == self.window:
            return pieces
        self.open[level].append(pieces)
        n[level] += 1
        return None

    def close(self) -> Iterator[list[tuple]]:
        """The rest as full windows, then sequences of powers of two."""
        left = [(level, pieces) for level, stack in enumerate(self.open) for pieces in stack]
        stream = [p for _, pieces in reversed(left) for p in pieces]
        total = sum(level for level, _ in left)
        sizes = [self.window] * (total // self.window)
        sizes += [1 << b for b in reversed(range(self.window.bit_length())) if total % self.window >> b & 1]
        stream.reverse()
        for size in sizes:
            pieces = []
            while size:
                doc_id, start, ids, doc_tokens = stream.pop()
                here, rest = ids[:size * ID_BYTES], ids[size * ID_BYTES:]
                pieces.append((doc_id, start, here, doc_tokens))
                size -= len(here) // ID_BYTES
                if rest:
                    stream.append((doc_id, start + len(here) // ID_BYTES, rest, doc_tokens))
            yield pieces


def _pack(tokenizer_path: str, end_id: int, window: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = _word_tokens(tokenizer_path), Packer(window)
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def write(pieces: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for doc_id, start, ids, doc_tokens in pieces:
                length = len(ids) // ID_BYTES
                rows.append((doc_id, start, length, ids, doc_tokens, next_id, offset))
                offset += length
            next_id += 1

        columns = [c.split()[0] for c in PIECES.split(", ")]
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                count = len(ids) // ID_BYTES
                full = count - count % window
                for start in range(0, full, window):
                    write([(doc_id, start, ids[start * ID_BYTES:(start + window) * ID_BYTES], count)])
                if count > full:
                    done = packer.add((doc_id, full, ids[full * ID_BYTES:], count), count - full)
                    if done:
                        write(done)
                if len(rows) >= 4096:
                    yield pd.DataFrame(rows, columns=columns)
                    rows.clear()
        for pieces in packer.close():
            write(pieces)
        yield pd.DataFrame(rows, columns=columns)
    return run


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Pack every document's tokens, each followed by ``end_id``, into sequences.

    Returns one row per piece: doc_id, start (tokens of its document before
    it), length, token_bytes (little-endian unsigned 32-bit ids), doc_tokens
    (with the end id), sequence_id and offset in that sequence. Sequences hold
    ``window`` tokens (a power of two); the few that are left at a task's end
    hold a smaller power of two, so no padding is needed. Every token lies in
    exactly one piece. A null text counts as empty and gives its end id alone;
    rows that repeat a doc_id are packed each on its own. The tokenizer file
    must be readable on the executors, split text at white space and have
    tokens that end a word; columns
    other than doc_id and text are ignored. An empty table gives no rows.
    """
    return docs.select("doc_id", "text").mapInPandas(_pack(tokenizer_path, end_id, window), PIECES)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces with a checksum of their ids in place of the ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, path).select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def packed_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_pieces(table(spark, folder, "documents"))
