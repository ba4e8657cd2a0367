"""Token ids of many texts at once, through the tokenizers library.

Encoding repeats itself: most words of a text have been encoded before.  A
text is therefore cut where its tokenizer always cuts, whatever stands around:
before the white space that follows a word.  Each distinct piece is encoded
once by the library and remembered, and a text's ids are its pieces' ids in
order.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Remembered pieces per Python worker, about 100 MB; beyond it the memory starts afresh.
REMEMBERED = 500_000
BATCH_CHARS = 6_000_000
# A control character marks the cuts; texts that hold it are encoded whole.
_CUT = "\x1f"
_BEFORE_SPACE = r"([^\s\x0B\x1C-\x1F\x85\p{Z}])([ \n])"
_MARKS = ".,;:!?"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: 0x100 + i for i, byte in enumerate(hidden)}


class Vocabulary:
    """One tokenizer file with its remembered pieces."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.space = chr(self.letters[0x20])
        # A vocabulary that drops white space and lowers its input needs fewer pieces.
        self.plain_words = self.encode_whole(" A\nb ") == self.encode_whole("a b")
        self.pieces: dict[str, bytes] = {}
        self.token_bytes = self._token_bytes() if type(self.tokenizer.decoder).__name__ == "ByteLevel" else None

    def _token_bytes(self) -> pa.Array:
        """The bytes that each id of a byte-level vocabulary stands for."""
        byte_of = {chr(self.letters.get(byte, byte)): byte for byte in range(256)}
        tokens = self.tokenizer.get_vocab()
        held = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            held[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        return pa.array(held, pa.binary())

    def encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece.  A single word goes to the library's model directly."""
        # Other letters may be rewritten together with the mark that follows.
        if piece[-1] in _MARKS and len(piece) > 1 and piece[-2].isascii() and piece[-2].isalpha():
            return self._known(piece[:-1]) + self._known(piece[-1])
        word = piece
        if not self.plain_words:
            if piece[0] == "\n" and piece[1:2].isalpha():
                return self._known("\n") + self._known(piece[1:])
            word = piece[1:] if piece[0] == " " else piece
        if not word.isalpha():
            return array("I", self.encode_whole(piece)).tobytes()
        if not word.isascii():
            if self.plain_words and (word != word.lower() or not unicodedata.is_normalized("NFC", word)):
                return array("I", self.encode_whole(piece)).tobytes()
            word = word.encode().decode("latin-1").translate(self.letters)
        if word is not piece and len(piece) > 0 and piece[0] == " ":
            word = self.space + word
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def _known(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = self._piece(piece) if piece else b""
        return ids

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.plain_words:
            parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        else:
            parts = pc.split_pattern(pc.replace_substring_regex(texts, _BEFORE_SPACE, rf"\1{_CUT}\2"), _CUT)
        words = parts.flatten().dictionary_encode()
        if len(self.pieces) > REMEMBERED:
            self.pieces = {}
        known, each = self.pieces.get, words.dictionary.to_pylist()
        ids = [known(piece) or self._known(piece) for piece in each]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool = pa.array(np.frombuffer(b"".join(ids), dtype=np.uint32))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pool)
        found = lists.take(words.indices)
        ends = found.offsets.to_numpy()
        return found.values.to_numpy(), ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()].astype(np.int64)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start, with the end."""
        special = [i for i, text in enumerate(texts) if _CUT in text]
        plain = ["" if _CUT in text else text for text in texts] if special else texts
        ids, starts = self._encode(pa.array(plain, pa.large_string()))
        if not special:
            return ids, starts
        parts = np.split(ids, starts[1:-1])
        for i in special:
            parts[i] = np.array(self.encode_whole(texts[i]), dtype=np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included."""
        if self.token_bytes is not None:
            pieces = self.token_bytes.take(lists.flatten())
            _, ends, data = pieces.buffers()
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            ends = np.frombuffer(ends, np.int32)[offsets] if len(pieces) else offsets
            try:
                return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), data]).cast(pa.string())
            except pa.ArrowInvalid:  # ids that stop inside a character; the library marks the gap
                pass
        return pa.array(self.tokenizer.decode_batch(lists.to_pylist(), skip_special_tokens=False), pa.string())


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once per Python worker."""
    return Vocabulary(path)


def portions(texts: Sequence[str], limit: int = BATCH_CHARS):
    """Slices of ``texts`` with about ``limit`` characters each, one text at least."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text) > limit:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
