"""Encoding texts with a tokenizer file, remembering the words already seen.

The tokenizer splits at white space and treats each piece by itself, so a text
encodes to the joined ids of its white-space separated pieces. Pieces seen
before are looked up. New ones of plain Latin text go through a byte-pair
encoder built from the same file's merges, several times as fast as the
tokenizer itself, which takes all others. The ids are the tokenizer's in each
case.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Pieces remembered by one worker process, about 150 bytes each. Long ones are
# encoded each time, so the memory is bounded whatever the texts hold.
MOST_REMEMBERED = 100_000
LONGEST_REMEMBERED = 64
# Printable ASCII and the precomposed Latin letters and signs.
PLAIN_LATIN = re.compile("[\n!-~¡-ɏ]+")
WORD_END = "</w>"


class LatinEncoder:
    """The byte-pair part of a lower-casing tokenizer whose words end in ``</w>``.

    A word's end is marked with a blank, which no word holds, so that the
    vocabulary becomes one of plain byte strings ranked by id.
    """

    def __init__(self, definition: dict):
        splitter = definition["pre_tokenizer"]["pretokenizers"][0]
        self.words = regex.compile(f"(?:{splitter['pattern']['Regex']})|\n")
        letters = _byte_letters()
        ranks = {}
        for token, number in definition["model"]["vocab"].items():
            stem, end, _ = token.partition(WORD_END)
            ranks[bytes(letters[c] for c in stem) + b" " * bool(end)] = number
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks,
                                          special_tokens={})
        self.separator = ranks[b"\n "]

    @staticmethod
    def fits(definition: dict) -> bool:
        """Whether the file describes such a tokenizer, with ids in merge order."""
        model = definition["model"]
        steps = [x["type"] for x in (definition["normalizer"] or {}).get("normalizers", [])]
        if model.get("end_of_word_suffix") != WORD_END or steps != ["NFC", "Replace", "Lowercase"]:
            return False
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
                for m in model["merges"]]
        return made == sorted(made)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        # A line feed stands between pieces; none of them can hold one.
        text = unicodedata.normalize("NFC", "\n".join(pieces)).lower()
        marked = " ".join(self.words.findall(text)) + " "
        ids = self.encoding.encode_to_numpy(marked).astype("<u4")
        cuts = (4 * np.flatnonzero(ids == self.separator)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *[c + 4 for c in cuts]], [*cuts, len(data)], strict=True)]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, and back.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceEncoder:
    """Texts to token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.definition = definition
        parts = json.loads(definition)
        self.latin = LatinEncoder(parts) if LatinEncoder.fits(parts) else None
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        pieces = text.replace("\n", " ").split(" ")
        new = list(set(pieces).difference(self.known))
        if new:
            if len(self.known) > MOST_REMEMBERED:
                self.known = {"": b""}
                new = [p for p in set(pieces) if p]
            plain, others = (new, []) if self._is_plain("\n".join(new)) else (
                [p for p in new if self._is_plain(p)], [p for p in new if not self._is_plain(p)])
            if plain:
                self.known.update(zip(plain, self.latin.encode_pieces(plain), strict=True))
            if others:
                self.known.update(zip(others, self._encode_others(others), strict=True))
        ids = b"".join(map(self.known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return ids

    def _is_plain(self, text: str) -> bool:
        return (self.latin is not None and PLAIN_LATIN.fullmatch(text) is not None
                and not any(token in text for token in self.special))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer itself, built at the first piece that needs it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_others(self, pieces: list[str]) -> list[bytes]:
        whole = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(whole.ids, dtype="<u4")
        owner = np.array(whole.word_ids, dtype=np.int64)
        ends = np.searchsorted(owner, np.arange(len(pieces) + 1))
        return [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """One encoder for each tokenizer and worker process; its memory outlives a task."""
    return PieceEncoder(definition)
