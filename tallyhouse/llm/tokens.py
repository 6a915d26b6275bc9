"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import (
    Batches,
    from_byte_buffers,
    sizes_to_offsets,
    split_batches,
    concat_ranges,
    to_byte_buffers,
)
from tallyhouse.llm.tables import sanitized_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_BATCH_BYTES = 6 << 20
MAX_CACHE_BYTES = 96 << 20
BYTES_PER_CACHED_WORD = 130
WORDS_PER_CHAIN = 128
TEXTS_PER_CALL = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class CachingEncoder:
    """A ``tokenizers`` wrapper that caches token ids per word when this does not change the output.

    Byte-level pre-tokenization splits after a run of letters, and before the last whitespace
    character preceding a non-whitespace one. Splitting a text at these boundaries preserves its
    token ids. Texts are encoded whole with other tokenizers, or if they contain a special token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(self._tokenizer)
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = _mark_pretoken_boundaries(data, text_offsets)
        for text_idx in np.flatnonzero(self._must_stay_whole(texts)):
            is_boundary[text_offsets[text_idx] + 1 : text_offsets[text_idx + 1]] = False
        boundaries = np.flatnonzero(is_boundary)

        words = from_byte_buffers(data, boundaries).dictionary_encode()
        ids, word_offsets = to_byte_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        id_offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return ids.view(TOKEN_ID_DTYPE), id_offsets

    def _must_stay_whole(self, texts: pa.Array) -> np.ndarray:
        is_unsplittable = np.full(len(texts), not self._can_cut)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_unsplittable |= pc.match_substring(texts, token.content).to_numpy(
                zero_copy_only=False
            )
        return is_unsplittable

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        word_ids = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(word_ids, None))
        if len(cache_misses):
            new_words = distinct_words.take(cache_misses)
            new_ids = (
                self._in_chains(new_words)
                if self._can_cut
                else self._one_by_one(new_words)
            )
            word_ids[cache_misses] = new_ids.to_numpy(zero_copy_only=False)
            self._known.update(zip(words[cache_misses], word_ids[cache_misses]))
            self._known_bytes += (
                BYTES_PER_CACHED_WORD * len(new_words)
                + new_words.nbytes
                + new_ids.nbytes
            )
        return pa.array(word_ids, pa.large_binary())

    def _in_chains(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated groups, which halves the cost, and split the ids by byte offset.

        A word starting with a space and a non-whitespace character has the same ids after any word.
        """
        data, word_offsets = to_byte_buffers(words)
        starts = word_offsets[:-1]
        can_concat = (np.diff(word_offsets) > 1) & (data[starts] == ord(" "))
        can_concat &= _is_non_whitespace(data.take(starts + 1, mode="clip"))
        can_concat[::WORDS_PER_CHAIN] = False
        concatenated = from_byte_buffers(
            data, np.append(starts[~can_concat], len(data))
        )

        ids = to_byte_buffers(self._one_by_one(concatenated))[0].view(TOKEN_ID_DTYPE)
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        id_offsets = np.searchsorted(token_offsets, word_offsets)
        is_aligned = token_offsets[-1] == len(data) and np.array_equal(
            token_offsets[id_offsets], word_offsets
        )
        return (
            from_byte_buffers(ids, id_offsets)
            if is_aligned
            else self._one_by_one(words)
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = []
        for start in range(0, len(strings), TEXTS_PER_CALL):
            batch = strings[start : start + TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                encoded.append(np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes())
        return pa.array(encoded, pa.large_binary())


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize whole documents, append ``eos_id`` to each, and split those over ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids`` with the ids as little-endian 32-bit integers. Only
    a document's first piece can be shorter than ``max_tokens``. A null or empty text yields one piece
    containing only ``eos_id``, and duplicate rows are each tokenized. ``tokenizer_path`` is read on
    the driver; it defaults to the 50k byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so storing the encoder there keeps its cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachingEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield _pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_tokens
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", sanitized_text(docs).alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    length = np.minimum(end, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": from_byte_buffers(ids, sizes_to_offsets(length)),
        }
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    uses_byte_level_regex = (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    )
    return (
        uses_byte_level_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )


def _is_non_whitespace(first_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that cannot start a whitespace character."""
    mask = first_bytes > ord(" ")
    for lead_byte in UNICODE_SPACE_LEAD_BYTES:
        mask &= first_bytes != lead_byte
    return mask


def _mark_pretoken_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a text starts or byte-level pre-tokenization always splits."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    current_bytes, next_bytes = data[:-1], data[1:]
    precedes_non_space = _is_non_whitespace(next_bytes) & ~is_boundary[1:-1]
    is_last_newline = precedes_non_space & (current_bytes == ord("\n"))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26

    is_boundary[: len(current_bytes)] |= is_last_newline | precedes_non_space & (
        current_bytes == ord(" ")
    )
    is_boundary[1:-1] |= is_last_newline | is_letter[:-1] & ~is_letter[1:] & (
        next_bytes < 0x80
    )
    return is_boundary
