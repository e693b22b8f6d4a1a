"""Encode texts with a pretrained tokenizer, exactly matching its library's output on unsplit text."""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from clicktide.llm.texts import Utf8, byte_slices, lengths_to_offsets, run_sums
from clicktide.storage import SharedPath

ENCODE_BYTES = 256 << 10
CHUNK_CHARACTERS = 16 << 10
REMEMBERED_BYTES = 32 << 20

_CONTEXT_CHARACTERS = 200
_WORDS_PER_PHRASE = 32
_SPACE_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")
# The byte-level pre-tokenizer always splits before _SPACES that follow a non-space character,
# and before _STOPS that follow an ASCII letter.
_SPACES, _STOPS = " \n", ".,"
_IDS_TYPE = pa.large_list(pa.uint32())


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    The file is a few megabytes regardless of corpus size. It is broadcast, so executors do not need
    a local copy.
    """

    content: Broadcast
    is_json: bool
    vocabulary_size: int = 0
    token_bytes: np.ndarray | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "TokenizerFile":
        """Load and broadcast a tokenizer. ``folder`` defaults to the local ``$TOKENIZER_DIR``."""
        if not name.endswith((".json", ".model")):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        content = (SharedPath(spark, folder) / name).read_bytes()
        broadcast = spark.sparkContext.broadcast(content)
        if name.endswith(".model"):
            return cls(broadcast, is_json=False)
        # Inspect the file on the driver to save tens of megabytes of memory on each worker.
        vocab_size = (
            max(tokenizers.Tokenizer.from_buffer(content).get_vocab().values()) + 1
        )
        config = json.loads(content)
        lengths = (
            _token_bytes(config, vocab_size)
            if _respects_word_boundaries(config)
            else None
        )
        return cls(broadcast, True, vocab_size, lengths)

    def encoder(self) -> "Encoder":
        content = self.content.value
        if not self.is_json:
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            return Encoder(
                lambda texts: model.encode(texts, num_threads=1), model.vocab_size()
            )
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the word cache: the library never frees it, so workers would leak memory per task.
        if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
            resize_cache(0)

        def encode(texts: list[str]) -> list[list[int]]:
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [encoding.ids for encoding in encodings]

        if self.token_bytes is not None:
            return WordEncoder(encode, self.token_bytes)
        return Encoder(encode, self.vocabulary_size)


class Encoder:
    """Splits texts at safe boundaries and encodes the chunks in size-bounded batches."""

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], vocabulary_size: int
    ):
        self._encode = encode
        self.vocabulary_size = vocabulary_size

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self._lengths(*self._encoded_pieces(texts))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        encoded, chunk_idx, offsets = self._encoded_pieces(texts)
        return encoded.take(chunk_idx).flatten().to_numpy(), self._lengths(
            encoded, chunk_idx, offsets
        )

    @staticmethod
    def _lengths(
        encoded: pa.Array, chunk_idx: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return run_sums(encoded.value_lengths().to_numpy()[chunk_idx], offsets)

    def _encoded_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return token ID lists, each chunk's index into them, and each text's chunk offsets."""
        split_texts = [list(self._cut(text)) for text in texts.to_pylist()]
        chunks = pa.array(
            [chunk for text in split_texts for chunk in text], pa.large_string()
        )
        return (
            self._in_batches(chunks),
            np.arange(len(chunks)),
            lengths_to_offsets(list(map(len, split_texts))),
        )

    def _in_batches(self, chunks: pa.Array) -> pa.Array:
        batches = (
            chunks[batch_slice].to_pylist()
            for batch_slice in byte_slices(chunks, ENCODE_BYTES)
        )
        encoded = (pa.array(self._encode(batch), _IDS_TYPE) for batch in batches)
        return pa.concat_arrays([pa.array([], _IDS_TYPE), *encoded])

    def _cut(self, text: str) -> Iterator[str]:
        """Split a long text at spaces where splitting leaves the surrounding tokens unchanged."""
        start, search_start = 0, CHUNK_CHARACTERS
        while space := _SPACE_BETWEEN_WORDS.search(text, search_start):
            pos = space.start()
            left = text[pos - _CONTEXT_CHARACTERS : pos]
            right = text[pos : pos + _CONTEXT_CHARACTERS]
            unsplit_ids, left_ids, *right_variants = self._encode(
                [left + right, left, right, right[1:]]
            )
            # Some tokenizers add a prefix space to every input, so also try dropping this space.
            for skipped, right_ids in enumerate(right_variants):
                if left_ids + right_ids == unsplit_ids:
                    yield text[start:pos]
                    start = pos + skipped
                    break
            search_start = pos + CHUNK_CHARACTERS
        yield text[start:]


class WordEncoder(Encoder):
    """Caches word encodings per task, for tokenizers that can split safely at any word boundary."""

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], token_bytes: np.ndarray
    ):
        super().__init__(encode, len(token_bytes))
        self._token_bytes = token_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._encoded = pa.array([], pa.large_string()), pa.array(
            [], _IDS_TYPE
        )

    def _encoded_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        if self._words.nbytes + self._encoded.nbytes > REMEMBERED_BYTES:
            self._forget()
        source = Utf8.of(texts)
        split_mask = _safe_split_mask(source)
        split_mask[source.bounds] = True
        starts = np.flatnonzero(split_mask[:-1])
        words, word_idx = source.pieces(starts)
        # Arrow builds a hash table from the second argument on every call, so pass the smaller there.
        match_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        is_new = cache_idx < 0
        cache_idx[is_new] = len(self._words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        self._words = pa.concat_arrays([self._words, new_words])
        self._encoded = pa.concat_arrays([self._encoded, self._in_phrases(new_words)])
        return self._encoded, cache_idx[word_idx], starts.searchsorted(source.bounds)

    def _in_phrases(self, words: pa.Array) -> pa.Array:
        """Encode words as phrases, which is much faster, then split the IDs by word byte length."""
        source = Utf8.of(words)
        starts = source.bounds[:-1]
        is_phrase_start = ~_safe_split_mask(source)[starts] | (
            np.arange(len(words)) % _WORDS_PER_PHRASE == 0
        )
        phrases, phrase_idx = source.pieces(starts[is_phrase_start])
        ids = self._in_batches(phrases).take(phrase_idx).flatten()
        offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()]).searchsorted(
            source.bounds
        )
        return pa.LargeListArray.from_arrays(offsets, ids)


def _safe_split_mask(source: Utf8) -> np.ndarray:
    """Return a mask of the byte offsets where splitting does not affect tokenization."""

    def matches_any(characters: str) -> np.ndarray:
        return np.logical_or.reduce(
            [source.data[1:] == byte for byte in characters.encode()]
        )

    lowercased = source.data[:-1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    mask = np.zeros(len(source.data) + 1, bool)
    mask[1:-1] = (matches_any(_SPACES) & ~source.white_space()[:-1]) | (
        matches_any(_STOPS) & after_letter
    )
    return mask


def _token_bytes(config: dict, vocabulary_size: int) -> np.ndarray:
    """Return the byte length of each token by ID. The vocabulary uses one character per byte."""
    vocabulary = config["model"]["vocab"]
    lengths = np.zeros(vocabulary_size, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token in config.get("added_tokens", []):
        lengths[token["id"]] = len(token["content"].encode())
    return lengths


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether a tokenizer is lossless and no stage crosses a ``_safe_split_mask`` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(_SPACES + _STOPS)
            for token in config.get("added_tokens", [])
        )
    )
