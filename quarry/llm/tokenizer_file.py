"""Reading a byte-level BPE tokenizer file, and its rule for splitting text into words.

The file is the JSON format of the ``tokenizers`` library. It is read on the Spark
driver and travels to the tasks as text (a few MB, fixed by the file), so executors
need no access to the path.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

DEFAULT_FILE = "byte_bpe_50k.json"
#: Below it lie the Latin letters, on which all versions of Unicode agree.
_FIRST_OTHER_LETTER = "\u0250"
#: The byte-level split rule, as it reads for ASCII text.
_ASCII_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII
)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Ids, merge ranks and special tokens of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        split = spec.get("pre_tokenizer") or {}
        byte_level = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if model["type"] != "BPE" or spec.get("normalizer") or not byte_level:
            raise ValueError("only byte-level BPE files without a normalizer are supported")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens with their own matching rules are not supported")
        self.special = special
        longest_first = sorted((t.encode() for t in special), key=len, reverse=True)
        #: Finds special tokens in UTF-8; without any, it finds nothing.
        self.special_bytes = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._symbols = dict(enumerate(byte_symbols()))
        self._words = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str

    def words(self, piece: str) -> list[str]:
        """The piece's words by the file's own split rule, spelled in byte symbols."""
        letters = piece.removeprefix(" ")
        if letters.isalpha() and max(letters) < _FIRST_OTHER_LETTER:
            return [piece.encode().decode("latin-1").translate(self._symbols)]
        if piece.isascii():
            return [word.translate(self._symbols) for word in _ASCII_WORDS.findall(piece)]
        return [word for word, _ in self._words(piece)]


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    """One parsed vocabulary for all tasks of a Python worker."""
    return Vocabulary(tokenizer_json)
