"""Executor-side tokenization of text into token ids.

Most tokenizers never merge across word boundaries, and words repeat heavily in a corpus. For those
tokenizers, each Python worker keeps a word cache and encodes only the cache misses, which produces
the same ids several times faster.
"""

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from types import ModuleType
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Approximate amount of text a task encodes at a time, and the size limit of each Python worker's
# cache of words and token ids (roughly 800,000 words).
BYTES_PER_SLICE = 8 * 2**20
MAX_KNOWN_BYTES = 36 * 2**20

# Latin letters, a pattern for letter-only words, and the punctuation split off the end of them.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
SIGNS = '!"#$%&)*,.:;?'
# Synthetic text covering every kind of word boundary and letter-only word.
PROBE_TEXT = (
    f"One of the U.S. team's cafés, été 12.5,\nÉtat end.\n\n  It is (as if) 東京 x {LETTERS}\n"
    f"{LETTERS} the{'the'.join(SIGNS)} "
)
# Public tokenizers for which the tests verify that per-word and full-text encoding match.
WORDWISE_TOKENIZERS = {"byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"}

Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def resolve_tokenizer_path(file: str) -> str:
    """Return the file's path on the driver, resolving relative paths against TOKENIZER_DIR."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), file)


def load_tokenizer(file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_document_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int, by_word: bool | None = None
) -> Encoder:
    """Return an executor-side function that replaces each batch's `text` column with token `ids`.

    `tokenizer_file` must be in the `tokenizers` library format. `text` must not be null, and other
    columns pass through. The only special token added is `end_id`, appended to each document.

    Texts are encoded in full unless the tokenizer is in `WORDWISE_TOKENIZERS` or the caller opts in
    with `by_word`. Raises ValueError if per-word encoding changes the ids of a probe text.
    """
    tokenizer, normalization_map = load_tokenizer(tokenizer_file), None
    if tokenizer_file in WORDWISE_TOKENIZERS if by_word is None else by_word:
        normalization_map = get_normalization_map(tokenizer)
        added_tokens = " a ".join(
            map(str, tokenizer.get_added_tokens_decoder().values())
        )
        probe = pa.array([f"{PROBE_TEXT}{added_tokens} a"])
        word_ids = encode_each(tokenizer, _split_words(probe)[0], normalization_map)
        if (
            b"".join(word_ids.to_pylist())
            != encode_each(tokenizer, probe, None)[0].as_py()
        ):
            raise ValueError(
                f"{tokenizer_file} gives other ids for words than for whole texts."
            )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    cache_key = uuid4().hex

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_fn = partial(
            encode_each, tokenizer_bc.value, spellings=normalization_map
        )
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            for row_slice in chunk_slices(get_text_buffers(texts)[0], BYTES_PER_SLICE):
                if normalization_map:
                    offsets, ids = encode_by_word(
                        texts[row_slice], encode_fn, cache_key
                    )
                else:
                    offsets, ids = unpack_numbers(encode_fn(texts[row_slice]))
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                id_lists = pa.ListArray.from_arrays(
                    offsets + np.arange(len(offsets)), ids_with_eos
                )
                pa.default_memory_pool().release_unused()
                yield batch[row_slice].drop_columns("text").append_column(
                    "ids", id_lists
                )

    return encode_batches


def encode_by_word(
    texts: pa.StringArray,
    encode_fn: Callable[[pa.StringArray], pa.Array],
    cache_key: str,
    no_split_pairs: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and flat token ids, calling `encode_fn` only on uncached words.

    Texts are never split between a pair of bytes flagged in `no_split_pairs`.
    """
    cache = _get_word_cache(cache_key)
    words, first_word_indices = _split_words(texts, no_split_pairs)
    # Prepend the cached words so that the remaining dictionary entries are exactly the misses.
    n_cached = len(cache.words)
    words = pa.concat_arrays([cache.words, words]).dictionary_encode()
    word_ids = pa.concat_arrays([cache.ids, encode_fn(words.dictionary[n_cached:])])
    # The most recently added words are the rarest, so evict them first.
    is_full = words.dictionary.nbytes + word_ids.nbytes > MAX_KNOWN_BYTES
    n_retained = n_cached // 2 if is_full else len(word_ids)
    cache.words, cache.ids = words.dictionary[:n_retained], word_ids[:n_retained]

    word_offsets, ids = unpack_numbers(word_ids.take(words.indices[n_cached:]))
    return word_offsets[first_word_indices], ids


def chunk_slices(offsets: np.ndarray, size: int) -> list[slice]:
    """Split the rows at `offsets` into slices of about `size` bytes, to bound memory use."""
    offsets = offsets.astype(np.int64)
    chunk_size = offsets[-1] // (offsets[-1] // size + 1) + 1
    _, first_rows = np.unique(offsets[:-1] // chunk_size, return_index=True)
    return [
        slice(*bounds) for bounds in pairwise([*first_rows.tolist(), len(offsets) - 1])
    ]


def pack_numbers(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each row's range of `values` into a binary of little-endian 32-bit integers."""
    buffers = [(4 * offsets).astype(np.int64), np.ascontiguousarray(values, "<i4")]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack_numbers(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets of a packed array and a flat view of its integers."""
    offsets, data = get_text_buffers(packed)
    return offsets.astype(np.int64) // 4, data.view("<i4")


def _get_word_cache(cache_key: str) -> ModuleType:
    """Return this Python worker's cache of `words` and `ids`, resetting it if the encoder changed.

    This code is serialized with every task, so the cache lives in a worker-local module.
    """
    cache = sys.modules.setdefault(
        "quaytally_known_words", ModuleType("quaytally_known_words")
    )
    if getattr(cache, "key", None) != cache_key:
        cache.words, cache.ids = pa.array([], pa.string()), pa.array(
            [], pa.large_binary()
        )
        cache.key = cache_key
    return cache


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets of a string or binary array and a view of its bytes."""
    _, offset_buffer, byte_buffer = texts.buffers()
    dtype = np.dtype(
        np.int64 if texts.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(
        offset_buffer, dtype, len(texts) + 1, dtype.itemsize * texts.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(byte_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )


def _split_words(
    texts: pa.StringArray, no_split_pairs: np.ndarray | None = None
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts losslessly, returning the words and the index of each text's first word.

    Splits occur between a visible character and a space or newline, between a letter and
    punctuation in `SIGNS`, and after an isolated newline. Ambiguous positions are not split.
    """
    offsets, utf8 = get_text_buffers(texts)
    byte, next_byte = utf8[:-1], utf8[1:]
    # The masks flag a character's last byte. 0xC3 is the lead byte of U+00C0 to U+00FF, which are
    # all letters except U+00D7 and U+00F7.
    is_letter = ((utf8 | 0x20) >= ord("a")) & ((utf8 | 0x20) <= ord("z"))
    is_letter[1:] |= (byte == 0xC3) & ((next_byte | 0x20) != 0xB7)
    is_visible = is_letter | (utf8 > 0x20) & (utf8 < 0x7F)
    is_punctuation = np.isin(np.arange(256), list(SIGNS.encode()))

    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[next_byte]
    starts_visible = is_visible[2:] | (utf8[2:] == 0xC3)
    is_boundary[2:-1] |= is_visible[:-2] & (utf8[1:-1] == ord("\n")) & starts_visible
    if no_split_pairs is not None:
        bounds = np.flatnonzero(is_boundary)
        is_boundary[bounds] = ~no_split_pairs[utf8[bounds - 1], utf8[bounds]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(utf8)
    )
    return words, np.searchsorted(bounds, offsets)


def get_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter, and a leading space, to its normalized and pre-tokenized form."""

    def preprocess(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is not None:
            text = "".join(
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        return text

    space_prefix = preprocess(" a").removesuffix(preprocess("a"))
    return str.maketrans(
        {" ": space_prefix} | {letter: preprocess(letter) for letter in LETTERS}
    )


def encode_each(
    tokenizer: Tokenizer, texts: pa.StringArray, spellings: dict[int, str] | None
) -> pa.Array:
    """Return each text's token ids as packed 32-bit integers.

    If the normalization map `spellings` is given, letter-only words go directly to the tokenizer's
    model. Normalization and pre-tokenization would only remap their characters, and account for
    about 80% of the run time.
    """
    # Each Spark task has a single core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenize, encoded = tokenizer.model.tokenize, []
    for text in texts.to_numpy(zero_copy_only=False):
        if spellings and PLAIN_WORD.fullmatch(text):
            ids = [token.id for token in tokenize(text.translate(spellings))]
        else:
            ids = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        encoded.append(array("i", ids).tobytes())
    return pa.array(encoded, pa.large_binary())
