"""Dictionary-encoded words for a block of texts, so expensive operations run once per distinct word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from creditloom.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text k consists of the words ``vocabulary[ids[bounds[k]:bounds[k + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalizing."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize, lowercase and strip non-alphanumeric characters, dropping words that become empty."""
        return cls.of(texts).lowered(dropping=r"[^\pL\pM\pN]+")._without_empty()

    def lowered(self, dropping: str) -> "Words":
        """Lowercase each word and remove matches of the ``dropping`` regex. Words may become empty."""
        encoded = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), dropping, ""
        ).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.bounds
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the space-separated n-gram of ``length`` words at each start index."""
        words = (
            self.vocabulary.take(self.ids[starts + offset]) for offset in range(length)
        )
        return pc.binary_join_element_wise(*words, pa.scalar(" ", self.vocabulary.type))

    def _without_empty(self) -> "Words":
        is_non_empty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.ids]
        return Words(
            self.vocabulary,
            self.ids[is_non_empty],
            lengths_to_offsets(is_non_empty)[self.bounds],
        )
