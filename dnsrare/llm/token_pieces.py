"""Token ids of many texts from pieces that tokenize on their own.

A tokenizer that never joins characters across certain places, such as white
space, gives a text the ids of its pieces, end to end.  Texts repeat most of
their pieces, so a worker remembers the ids of those it met lately.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A token that every tokenizer here knows, matched before anything else in a text.
_MARK = "<|endoftext|>"
_SPECIAL = "<|"
# Pieces in each of the two generations that are remembered.
_REMEMBERED = 300_000
_JOINED = 500
# Words of letters that no Unicode normalization changes.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Steps that do no more to such a word than fold its case and keep it whole.
_FOLDING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_SPLITTING = {"type": "Split", "behavior": "Removed", "invert": True,
              "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}}

# Kinds of bytes; separators are those that some patterns take for white space.
_SPACE, _SEPARATOR, _LETTER, _STOP = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(0x09, 0x0E), 0x20]] = _SPACE
_KINDS[0x1C:0x20] = _SEPARATOR
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
# Marks that no token joins to a letter before them; others may belong to "'s" or to a special token.
_KINDS[list(b".,;:!?)(\"#$%&*+-/=@[\\]^`{}~")] = _STOP
_KINDS = _KINDS.tobytes()
# Last bytes of the white-space characters beyond ASCII, by the length of the character.
_WIDE_SPACE_2, _WIDE_SPACE_3 = np.zeros(256, bool), np.zeros(256, bool)
_WIDE_SPACE_2[[0x85, 0xA0]] = True
_WIDE_SPACE_3[[*range(0x80, 0x8B), 0x9F, 0xA8, 0xA9, 0xAF]] = True


def _word_tokenizer(definition: str):
    """The same model behind a plain split at spaces, and by id whether a token ends a word.

    Most of the time for a new word goes to patterns and normalization that do
    nothing to plain letters.  None if the definition has other steps.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    parts = json.loads(definition)
    folding, splitting = parts.get("normalizer") or {}, parts.get("pre_tokenizer") or {}
    first, *others = splitting.get("pretokenizers") or [None]
    suffix, vocabulary = parts["model"].get("end_of_word_suffix"), parts["model"]["vocab"]
    if (not suffix or folding.get("normalizers") != _FOLDING or first != _SPLITTING
            or [step["type"] for step in others] != ["ByteLevel"] or others[0].get("add_prefix_space")
            or any(byte + suffix not in vocabulary for byte in pre_tokenizers.ByteLevel.alphabet())):
        return None
    splitting["pretokenizers"][0] = {"type": "CharDelimiterSplit", "delimiter": " "}
    light = Tokenizer.from_str(json.dumps({**parts, "normalizer": None, "added_tokens": [], "post_processor": None}))
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
    return light, ends_word


class PieceTokenizer:
    """Ids of pieces, remembered in two generations so that frequent pieces stay."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self.tokenizer.token_to_id(_MARK)
        self.words = _word_tokenizer(definition)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of plain words, encoded many at a time; a word ends with a token that says so."""
        light, ends_word = self.words
        texts = [" ".join(words[at:at + _JOINED]).lower() for at in range(0, len(words), _JOINED)]
        found = light.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(f.ids for f in found), "<u4")
        data, at, known = ids.tobytes(), 0, {}
        for word, end in zip(words, (4 * np.flatnonzero(ends_word[ids]) + 4).tolist(), strict=True):
            known[word] = data[at:end]
            at = end
        return known

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of new pieces; many are encoded as one text, those that are no plain words with a special token after each."""
        known = self._encode_words([p for p in pieces if _WORD.fullmatch(p)]) if self.words else {}
        plain = [p for p in pieces if p not in known and _SPECIAL not in p]
        texts = [_MARK.join(plain[at:at + _JOINED]) + _MARK for at in range(0, len(plain), _JOINED)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(f.ids for f in found), "<u4")
        ends = np.flatnonzero(ids == self.mark).tolist()
        data, at = ids.tobytes(), 0
        for piece, end in zip(plain, ends, strict=True):
            known[piece] = data[4 * at:4 * end]
            at = end + 1
        for piece in pieces:
            if _SPECIAL in piece:
                known[piece] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        return known

    def ids_of(self, pieces: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of distinct pieces."""
        recent, older = self.recent, self.older
        found = list(map(recent.get, pieces))
        missing = [at for at, ids in enumerate(found) if ids is None]
        new = []
        for at in missing:
            piece = pieces[at]
            if piece in older:
                recent[piece] = older[piece]
            else:
                new.append(piece)
        if new:
            recent.update(self._encode(new))
        for at in missing:
            found[at] = recent[pieces[at]]
        if len(recent) > _REMEMBERED:
            self.recent, self.older = {}, recent
        return found

    def texts(self, pieces: pa.Array, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, end to end and with ``end_id`` after every text, and the number of ids of each text.

        ``ends`` counts the pieces up to the end of every text.
        """
        pieces = pieces.dictionary_encode()
        known = self.ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.append(np.fromiter(map(len, known), np.int64, len(known)) >> 2, 1)
        first = np.cumsum(size) - size
        pool = np.append(np.frombuffer(b"".join(known), "<u4"), np.uint32(end_id))
        which = np.insert(pieces.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends, len(known))
        count = size[which]
        upto = np.concatenate(([0], np.cumsum(count)))
        at = np.repeat(first[which] - upto[:-1], count)
        at += np.arange(upto[-1])
        return pool[at], np.diff(upto[np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))])


def spaced_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut where no token reaches across, and the number of pieces up to each text's end.

    Tokenizers either drop white space or put a space in front of the
    word after it, and never join a word with the white space or the stop behind
    it, nor a single line break with the letter that follows.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, base)
    offsets = offsets - base
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    cut = np.zeros(size + 1, bool)
    cut[1:size] = (kinds[1:] == _SPACE) & (kinds[:-1] != _SPACE) & (kinds[:-1] != _SEPARATOR)
    # No cut between a wide white-space character and the white space behind it.
    at = np.flatnonzero(cut[:size])
    at = at[data[at - 1] >= 0x80]
    last, second, third = data[at - 1], data[at - 2], data[np.maximum(at - 3, 0)]
    cut[at[((second == 0xC2) & _WIDE_SPACE_2[last]) | ((third >= 0xE1) & (third <= 0xE3) & _WIDE_SPACE_3[last])]] = False
    cut[1:size] |= (kinds[1:] == _STOP) & (kinds[:-1] == _LETTER)
    # Accented letters of Latin-1 are two bytes; × and ÷ are among them, but no letters.
    at = 2 + np.flatnonzero((kinds[2:] == _STOP) & (data[:-2] == 0xC3))
    cut[at[(data[at - 1] != 0x97) & (data[at - 1] != 0xB7)]] = True
    cut[2:size] |= (kinds[2:] == _LETTER) & (data[1:-1] == 10) & (kinds[:-2] >= _LETTER)
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data))
    return pieces, np.searchsorted(edges, offsets[1:])
