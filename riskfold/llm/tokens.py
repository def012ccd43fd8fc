"""Exact token ids of whole texts, with each distinct word tokenized once.

Splitting a text at white space never changes its ids as long as the
tokenizer drops white space before it merges characters, so a batch is encoded
through its vocabulary.  Words of plain letters, digits and punctuation go
straight to the merge model; every other word takes the tokenizer's full path.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER = "word_bpe_49k.json"
# Letters up to U+017E whose lower case and composed form are single characters; no apostrophe.
_PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-įı-ž]+")
_PIECES = re.compile(r"[a-zß-öø-ž]+|[0-9]|[^a-zß-öø-ž0-9]+")
CACHED_PIECES = 400_000


def tokenizer_json(path: str | None = None) -> str:
    """Text of the tokenizer's file; by default the word tokenizer in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_text(encoding="utf-8")


class WordEncoder:
    """Encodes Arrow arrays of texts without special tokens; remembers pieces between batches."""

    def __init__(self, definition: str, cached_pieces: int = CACHED_PIECES):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces: dict[str, list[int]] = {}
        self.cached_pieces = cached_pieces

    def _word(self, word: str) -> list[int]:
        if not _PLAIN.fullmatch(word) or "<|" in word:
            return self.tokenizer.encode(word, add_special_tokens=False).ids if word else []
        ids: list[int] = []
        for piece in _PIECES.findall(word.lower()):
            found = self.pieces.get(piece)
            if found is None:
                symbols = piece if piece.isascii() else self.bytes.pre_tokenize_str(piece)[0][0]
                found = self.pieces[piece] = [t.id for t in self.model.tokenize(symbols)]
            ids += found
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, ``end_id`` after each text, and where each text starts.

        A null text counts as empty.
        """
        if len(self.pieces) > self.cached_pieces:
            self.pieces.clear()
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        bounds = lists.offsets.to_numpy().astype(np.int64)
        words = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        bounds = bounds - bounds[0]
        of_word, sizes = [], np.empty(len(words.dictionary) + 1, np.int64)
        for i, word in enumerate(words.dictionary.to_pylist()):
            ids = self._word(word)
            sizes[i] = len(ids)
            of_word += ids
        of_word.append(end_id)
        sizes[-1] = 1
        # The end id is one more word, placed after the last word of each text.
        codes = np.insert(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds[1:], len(sizes) - 1)
        bounds = bounds + np.arange(len(bounds))
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        ids = np.array(of_word, np.uint32)[np.repeat(starts[codes] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[bounds]
