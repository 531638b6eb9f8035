"""Token ids of texts, from a tokenizer file that each Spark task opens for itself."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

TOKENIZER_NAME = "byte_bpe_50k.json"
PIECE_MODEL_NAME = "piece_bpe_32k.model"
# At about 200 bytes a piece.  Short pieces recur most, so they stay when the cache is full.
MAX_CACHED_PIECES = 700_000
LASTING_PIECE_LENGTH = 9

# White space (Unicode White_Space) with the text after it, where punctuation after a run of plain letters stands apart.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = "!-/:-@\\[-`{-~"
_PIECE = re.compile(f"[{_SPACE}]*[{_LETTERS}]+(?=[{_PUNCTUATION}{_SPACE}]|$)|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def default_tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def default_piece_model() -> str:
    """The vocabulary of pieces in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_NAME)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; the name of a special token in a text is that token.

    A byte-level vocabulary without a prefix space never joins a character to
    white space after it, nor a letter to punctuation after it, so such a text
    is encoded piece by piece and each distinct piece only once.  Other vocabularies encode whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        names = [re.escape(token["content"]) for token in parts.get("added_tokens") or []]
        self._added = re.compile("|".join(names)) if names else None
        splits = parts.get("pre_tokenizer") or {}
        self._by_piece = (
            parts.get("normalizer") is None
            and splits.get("type") == "ByteLevel"
            and not splits.get("add_prefix_space")
            and splits.get("use_regex", True)
        )
        self._pieces: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in encoded)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; NULL counts as empty."""
        if not self._by_piece:
            return self._encode([t or "" for t in texts])
        named = [bool(t and self._added and self._added.search(t)) for t in texts]
        split = [_PIECE.findall(t) if t and not whole else [] for t, whole in zip(texts, named)]
        if len(self._pieces) > MAX_CACHED_PIECES:
            lasting = {p: ids for p, ids in self._pieces.items() if len(p) <= LASTING_PIECE_LENGTH}
            self._pieces = lasting if len(lasting) < MAX_CACHED_PIECES // 2 else {}
        missing = list(set().union(*split).difference(self._pieces))
        for first in range(0, len(missing), 20_000):
            part = missing[first : first + 20_000]
            self._pieces.update(zip(part, self._encode(part)))
        known = self._pieces.__getitem__
        by_name = iter(self._encode([t for t, whole in zip(texts, named) if whole]))
        return [next(by_name) if whole else b"".join(map(known, pieces)) for pieces, whole in zip(split, named)]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    """One encoder per Python process, kept between tasks."""
    return TextEncoder(path)
