"""Apply a BPE tokenizer from the ``tokenizers`` library to Arrow batches.

These tokenizers encode each word independently, and words repeat throughout a corpus. Each worker
therefore encodes a distinct word once, caches the result and assembles each text's token IDs with
Arrow. The output is identical to the library's and several times faster to compute.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from firmlake.llm.arrays import lists, lengths_to_offsets, pack, unpack
from firmlake.llm.words import is_whitespace

_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 512
_PUNCTUATION = list(b"!,.:;?")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_WHITESPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_PROBE_TEXT = (
    "It's one of the 12 words, isn't it?\n\n  Éte: 3.5 km; a.b.c. 東京 (end)!  "
)


class SharedTokenizer:
    """A tokenizer definition loaded on the driver and broadcast to executors.

    The broadcast is about the size of the vocabulary. Raises ``ValueError`` if encoding a probe
    text word by word differs from encoding it whole.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        tokenizer = BatchTokenizer(definition)
        _, ids = unpack(tokenizer.encode(pa.array([_PROBE_TEXT])), tokenizer.id_type)
        if (
            ids.tolist()
            != tokenizer.library.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"the tokens of {path} depend on neighboring words")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> BatchTokenizer:
        """Return this worker's tokenizer. It and its word cache live as long as the broadcast."""
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = BatchTokenizer(state["definition"])
        return state["tokenizer"]


def find_word_boundaries(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets of text and word boundaries, which no token spans."""
    whitespace_mask = is_whitespace(data)
    word_ends = np.flatnonzero(whitespace_mask[1:] & (data[:-1] > 0x20)) + 1
    after_unicode_space = (data[word_ends - 1] >= 0x80) & np.isin(
        data[word_ends - 2], _UNICODE_WHITESPACE_BYTES
    )
    punct_offsets = np.flatnonzero(np.isin(data[1:], _PUNCTUATION, kind="sort")) + 1
    prev_lower = data[punct_offsets - 1] | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[word_ends[~after_unicode_space]] = True
    is_boundary[punct_offsets[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = (
        True
    )
    return np.flatnonzero(is_boundary)


class BatchTokenizer:
    """A tokenizer with a bounded word cache. Applies no special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Disable parallelism because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.size = max(self.library.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._words = self._word_ids = pa.array([], pa.binary())
        self._tokens: pa.Array | None = None

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token IDs, packed as ``id_type``. A null text has no tokens."""
        offsets, data = unpack(texts)
        boundaries = find_word_boundaries(offsets, data)
        words = pack(boundaries, data).dictionary_encode()
        word_offsets, ids = unpack(self._recall(words.dictionary).take(words.indices))
        return pack(word_offsets[np.searchsorted(boundaries, offsets)], ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each ID list as the library would, keeping special tokens. Null decodes to ''."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size)
        ).fill_null(False)
        if self._tokens is None:
            self._tokens = pa.array(
                map(self.library.id_to_token, range(self.size)), pa.string()
            )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        in_vocab = tokens.is_valid()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(in_vocab.to_numpy(zero_copy_only=False))[
                offsets
            ]
            flat_ids = flat_ids.filter(in_vocab)
            tokens = tokens.filter(in_vocab)
        if self.library.decoder is None:
            return pc.binary_join(lists(offsets, tokens), " ")
        sequences = lists(offsets, flat_ids).to_pylist()
        return pa.array(
            self.library.decode_batch(sequences, skip_special_tokens=False), pa.string()
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return packed token IDs for distinct words, encoding and caching any cache misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._words = self._word_ids = pa.array([], pa.binary())
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            words = words.take(misses)
            batch_starts = range(0, len(words), _WORDS_PER_CALL)
            encoded = [
                self._encode_words(words.slice(start, _WORDS_PER_CALL))
                for start in batch_starts
            ]
            self._words = pa.concat_arrays([self._words, words])
            self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self.library.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        return pack(offsets, np.array(encoding.ids, self.id_type))
