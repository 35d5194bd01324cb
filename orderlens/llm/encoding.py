"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Pieces whose ids are remembered at most, per Python worker: some 50 MB.
REMEMBERED_PIECES = 200_000

#: Texts of these characters, once in lower case, are cut by ``PIECES`` exactly as
#: the word vocabulary cuts them; other texts go through the tokenizer whole.
PLAIN = re.compile(r"[\t\n\r -~ß-öø-į]*")
#: A run of letters, a digit, an English ending after an apostrophe, or a run of
#: other signs.
PIECES = re.compile(r"[a-zß-öø-į]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\t\n\r 0-9a-zß-öø-į]+")


def default_vocabulary() -> str:
    """The word vocabulary in the folder that the environment variable
    ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Signs(dict):
    """How the vocabulary spells each character, learnt when first met."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code)))
        return self[code]


class Pieces(dict):
    """The ids of each piece as little-endian 32-bit integers, learnt likewise."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize, self.signs = tokenizer.model.tokenize, Signs(tokenizer)

    def __missing__(self, piece: str) -> bytes:
        form = piece if piece.isascii() else piece.translate(self.signs)
        self[piece] = found = array("I", [token.id for token in self.tokenize(form)]).tobytes()
        return found


class WordEncoder:
    """Encodes texts in pieces and remembers the ids of each distinct piece.

    Made for vocabularies that ignore case and white space and cut texts by
    ``PIECES``; the ids equal those of the tokenizer on the whole text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(
            re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.known = Pieces(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text (null: none) as little-endian 32-bit integers."""
        text = text or ""
        lower = text.lower()
        if not PLAIN.fullmatch(lower) or self.special.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, PIECES.findall(lower)))

    def encode_column(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """The ids of each text of a column, followed by ``end_id``."""
        end = np.array([end_id], dtype="<u4").tobytes()
        for at in range(0, len(texts), 256):
            for text in texts.slice(at, 256).to_pylist():
                yield self.encode(text) + end
