"""Token ids for batches of texts, from a `tokenizers` file."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stopclock.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    split_at_offsets,
    to_utf8_buffers,
)

# The pieces that a task remembers. Beyond this it starts afresh.
MAX_CACHED_PIECES = 500_000

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# A run of Latin or Cyrillic letters, which the byte-level pattern does not split.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
_OTHER, _LETTER, _DIGIT, _PUNCTUATION, _SPACE, _LINE_BREAK = range(6)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isalnum():
        return _LETTER if character.isalpha() else _DIGIT
    return {b" ": _SPACE, b"\n": _LINE_BREAK}.get(
        character, _PUNCTUATION if 0x20 < byte < 0x7F else _OTHER
    )


def _build_byte_alphabet() -> np.ndarray:
    """How a byte-level vocabulary spells each byte: visible Latin-1 as itself, the rest in order from U+0100."""
    visible = np.array(
        [chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)]
    )
    return np.where(visible, np.arange(256), 255 + np.cumsum(~visible)).astype("<u2")


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
_BYTE_ALPHABET = _build_byte_alphabet()


class BatchEncoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level tokenizer splits a text by a fixed pattern and encodes each part by itself. Texts are cut at places
    where that pattern is sure to split, and the tokenizer sees each distinct piece once. Other kinds of tokenizer, and
    texts that spell out an added token, are encoded whole.
    """

    def __init__(self, definition: str):
        # A task has one core; the library would otherwise start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        self._cuttable = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and tokenizer.normalizer is None
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers. A null has none."""
        texts = texts.fill_null("")
        whole = np.full(len(texts), not self._cuttable)
        for token in self._added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        direct = iter(self._encode(texts.filter(whole)))
        pieced = iter(self._encode_pieces(texts.filter(~whole)))
        return [
            next(direct).values.to_numpy() if is_whole else next(pieced)
            for is_whole in whole
        ]

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for first in range(0, len(texts), 1024):
            batch = texts[first : first + 1024].to_pylist()
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _encode_pieces(self, texts: pa.Array) -> list[np.ndarray]:
        data, text_bounds = to_utf8_buffers(texts)
        cuts = _find_safe_split_offsets(data, text_bounds)
        pieces = split_at_offsets(data, cuts).dictionary_encode()
        ids = self._remembered(pieces.dictionary).take(pieces.indices)
        id_bounds = sizes_to_offsets(ids.value_lengths().to_numpy())[
            np.searchsorted(cuts, text_bounds)
        ]
        return np.split(ids.flatten().to_numpy(), id_bounds[1:-1])

    def _remembered(self, pieces: pa.Array) -> pa.ListArray:
        if len(self._pieces) > MAX_CACHED_PIECES:
            self._pieces, self._ids = self._pieces[:0], self._ids[:0]
        # Looked up this way round, the hash table is of the batch rather than of the whole cache.
        known = pc.index_in(self._pieces, pieces)
        places = np.full(len(pieces), -1)
        places[known.drop_null().to_numpy()] = np.flatnonzero(known.is_valid())
        new = np.flatnonzero(places < 0)
        strings = pieces.take(new).cast(pa.large_string())
        is_word = pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for chosen, encode in ((is_word, self._encode_words), (~is_word, self._encode)):
            places[new[chosen]] = len(self._pieces) + np.arange(
                np.count_nonzero(chosen)
            )
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(new[chosen])])
            self._ids = pa.concat_arrays([self._ids, encode(strings.filter(chosen))])
        return self._ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Hand plain words straight to the tokenizer's model, at a quarter of the cost of a whole encoding."""
        data, bounds = to_utf8_buffers(words)
        spelt = _BYTE_ALPHABET[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids, ends = [], [0]
        for start, end in pairwise(bounds.tolist()):
            ids += [token.id for token in tokenize(spelt[start:end])]
            ends.append(len(ids))
        return to_list_array(np.array(ends), np.array(ids, np.uint32))


def _find_safe_split_offsets(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Offsets at which the byte-level pattern splits, and splits both sides as it would each alone."""
    classes = _BYTE_CLASSES[data]
    visible = (classes >= _LETTER) & (classes <= _PUNCTUATION)
    followed = np.append(visible[1:], False)
    followed[text_bounds[text_bounds > 0] - 1] = False
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = (
        (classes[1:] >= _SPACE) & (visible[:-1] | followed[1:])
        | (classes[:-1] == _LETTER) & (classes[1:] == _PUNCTUATION)
        | (classes[:-1] == _LINE_BREAK) & visible[1:]
    )
    cuts[text_bounds] = True
    return np.flatnonzero(cuts)
