"""Pre-tokenization for byte-level BPE: split text into words that are merged independently."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from materia.llm.arrays import Lists, sizes_to_offsets
from materia.llm.words import split_chunks

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Up to this many characters, merging a word is faster than searching it for safe split points.
_SHORT_WORD_BYTES = 48

_CONTINUATION_BYTES = range(0x80, 0xC0)


class WordSplitter:
    """Split text with `SPLIT_PATTERN`, then split long words further at safe split points.

    A safe split point ("seam") is a position in the word that none of the vocabulary's `tokens` spans.
    Merges only produce vocabulary tokens, so splitting there leaves the ids unchanged. Merging scans a
    word once per distinct merge, so text without spaces could otherwise take minutes.
    """

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._tokens = tokens
        self._pattern = regex.compile(SPLIT_PATTERN)

    @cached_property
    def _beginnings(self) -> dict[bytes, bool]:
        """Map each token prefix to whether it is itself a token."""
        prefixes = {
            token[:end]: False for token in self._tokens for end in range(1, len(token))
        }
        return prefixes | dict.fromkeys(self._tokens, True)

    def cut_at_seams(self, word: str) -> Iterator[str]:
        data, prefixes = word.encode(), self._beginnings
        start = max_end = 0
        for pos, byte in enumerate(data):
            if start < max_end <= pos and byte not in _CONTINUATION_BYTES:
                yield data[start:pos].decode()
                start = pos
            for end in range(max(max_end, pos) + 1, len(data) + 1):
                if (is_token := prefixes.get(data[pos:end])) is None:
                    break
                if is_token:
                    max_end = end
        yield data[start:].decode()

    def _words(self, chunk: str) -> list[str]:
        words = self._pattern.findall(chunk)
        if len(chunk) <= _SHORT_WORD_BYTES:
            return words
        return [piece for word in words for piece in self.cut_at_seams(word)]

    def split(self, chunks: pa.Array) -> tuple[pa.Array, Lists]:
        """Return the distinct binary words of `chunks` and each chunk's indices into them.

        Most chunks are a space followed by a few letters. These are a single word and skip the regex.
        """
        is_alpha = pc.utf8_is_alpha(pc.utf8_slice_codeunits(chunks, 1))
        is_word = pc.and_(pc.starts_with(chunks, " "), is_alpha).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & (pc.utf8_length(chunks).to_numpy() <= _SHORT_WORD_BYTES)
        regex_words, regex_indices = split_chunks(chunks.filter(~is_word), self._words)
        single_words = chunks.filter(is_word).cast(pa.string())
        words = pa.concat_arrays([regex_words, single_words]).dictionary_encode()
        regex_codes, single_codes = np.split(
            words.indices.to_numpy(), [len(regex_words)]
        )
        sizes = np.ones(len(chunks), np.int64)
        sizes[~is_word] = regex_indices.sizes
        is_single = np.repeat(is_word, sizes)
        codes = np.empty(sizes.sum(), np.int32)
        codes[is_single], codes[~is_single] = (
            single_codes,
            regex_codes[regex_indices.values],
        )
        return words.dictionary.cast(pa.binary()), Lists(codes, sizes_to_offsets(sizes))
