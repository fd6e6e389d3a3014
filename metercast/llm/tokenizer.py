"""Batch encoding with ``tokenizers``. Each tokenizer is loaded once and shipped with the tasks."""

import os
import re
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from metercast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    slice_by_size,
    to_binary,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Latin-1 letters remain letters after normalisation, so punctuation after one starts a new word.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"

_BYTES_PER_CALL = 1 << 14
_WORDS_PER_CALL = 1 << 9
_WORDS_PER_SLICE = 1 << 18


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``folder`` (default ``$TOKENIZER_DIR``) without truncation or padding."""
    tokenizer = Tokenizer.from_file(
        str(Path(folder or os.environ["TOKENIZER_DIR"], name))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace only delimits words and produces no tokens."""
    return not tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids


def spaces_lead_words(tokenizer: Tokenizer) -> bool:
    """Return whether standard byte-level splitting is used, attaching a space to the next word."""
    splitter = tokenizer.pre_tokenizer
    return (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split before each space that follows a visible ASCII character. Zero-copy and lossless."""
    data, lengths = from_binary(texts, np.uint8)
    offsets = lengths_to_offsets(lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary(data, np.diff(boundaries)).view(pa.string())
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


def encode_each(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    """Encode each string independently into token IDs. ``strings`` must not contain nulls."""
    ids = [np.zeros(0, np.int32)]
    lengths = [np.zeros(0, np.int64)]
    for rows in slice_by_size(pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL):
        batch = strings[rows].to_numpy(zero_copy_only=False).tolist()
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


def _model_alphabet(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table from letters and a leading space to their pre-tokenized form.

    Return None unless a sequence of them reaches the model as a single pre-token.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    if not tokenizer.pre_tokenizer or any(
        re.fullmatch(r"[\w\s.,]*", token) for token in added
    ):
        return None
    letters = " " + "".join(re.findall(LETTER, "".join(map(chr, range(256)))))
    alphabet = {ord(letter): "".join(pre_tokenize(letter)) for letter in letters}
    return (
        alphabet
        if pre_tokenize(f"{letters}.,") == [letters.translate(alphabet), ".,"]
        else None
    )


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode like :func:`encode_each`, but several times faster for alphabetic words.

    Tokenization time is dominated by normalisation, pre-tokenization and offset tracking. Letters
    followed only by periods or commas need none of these, so they are passed directly to the model.
    """
    alphabet = _model_alphabet(tokenizer)
    if not alphabet or not len(words):
        return encode_each(tokenizer, words)
    trimmed = pc.ascii_rtrim(words, ".,")
    is_alpha = pc.match_substring_regex(trimmed, f"^ ?{LETTER}+$")
    stem_len = pc.if_else(is_alpha, pc.binary_length(trimmed), 0).to_numpy()
    data, sizes = from_binary(words, np.uint8)
    parts = to_binary(data, np.column_stack([stem_len, sizes - stem_len]).ravel()).view(
        pa.string()
    )
    stems, suffixes = (parts[i::2].dictionary_encode() for i in (0, 1))

    tokenize = tokenizer.model.tokenize
    vocab = stems.dictionary
    ids = (
        [token.id for token in tokenize(stem.as_py().translate(alphabet))]
        for stem in vocab
    )
    stem_ids = (
        pa.array(batch, pa.list_(pa.int32())) for batch in batched(ids, _WORDS_PER_CALL)
    )
    lookup = pa.concat_arrays([*stem_ids, encode_each(tokenizer, suffixes.dictionary)])
    rows = np.column_stack(
        [stems.indices.to_numpy(), suffixes.indices.to_numpy() + len(vocab)]
    )
    encoded_parts = lookup.take(rows.ravel())
    return pa.ListArray.from_arrays(encoded_parts.offsets[::2], encoded_parts.values)


def expand_word_ids(
    token_ids_by_word: pa.ListArray, word_indices: np.ndarray, n_words: np.ndarray
) -> Iterator[pa.ListArray]:
    """Yield batches of per-text token IDs, looking up ``word_indices`` in ``token_ids_by_word``."""
    offsets = lengths_to_offsets(n_words)
    for rows in slice_by_size(n_words, _WORDS_PER_SLICE):
        bounds = offsets[rows.start : rows.stop + 1]
        encoded = token_ids_by_word.take(word_indices[bounds[0] : bounds[-1]])
        yield pa.ListArray.from_arrays(
            encoded.offsets.take(bounds - bounds[0]), encoded.values
        )


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[pa.ListArray]:
    """Yield batches of per-text token IDs. A null text produces an empty list.

    Words are deduplicated before encoding when the tokenizer allows it.
    """
    if drops_white_space(tokenizer):
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    elif spaces_lead_words(tokenizer):
        word_lists = _split_before_spaces(texts.fill_null(""))
    else:
        yield encode_each(tokenizer, texts.fill_null(""))
        return
    n_words = word_lists.value_lengths().to_numpy()
    words = word_lists.flatten().dictionary_encode()
    del word_lists
    token_ids_by_word = encode_words(tokenizer, words.dictionary)
    yield from expand_word_ids(token_ids_by_word, words.indices.to_numpy(), n_words)
