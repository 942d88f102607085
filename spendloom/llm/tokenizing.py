"""Encodes texts as token ids using a Hugging Face `tokenizers` file."""

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spendloom.llm.arrays import from_binary, lengths_to_offsets, to_binary
from spendloom.llm.batches import MEGABYTE, rebatch_by_size, map_batches, select_texts
from spendloom.llm.words import padded

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each distinct word is encoded once per batch of this size.
BATCH_MEGABYTES = 40

# An optional space followed by Latin letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _build_byte_alphabet() -> np.ndarray:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 onward."""
    fallback_codes = iter(range(0x100, 0x200))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(0x100)]
    return np.array(
        [
            byte if visible else next(fallback_codes)
            for byte, visible in enumerate(is_visible)
        ],
        "<u2",
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer splits regardless of context.

    Splits occur at a space or newline after a visible character, after such a newline if a letter
    follows, and at common punctuation after an ASCII or Latin-1 letter. The mask has one extra
    element for the end of the data.
    """
    is_split = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_ascii_letter = (data | 0x20) - ord("a") < 26
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current >= ord("!")) & (current <= ord("."))
    is_split[1:-1] = (is_space & (previous > ord(" "))) | (
        is_punct & is_ascii_letter[:-1]
    )
    multibyte_ends = np.flatnonzero((is_space | is_punct) & (previous > 0x7F))
    is_latin1_letter = (data[multibyte_ends - 1] == 0xC3) & (
        data[multibyte_ends] | 0x20 != 0xB7
    )
    is_split[multibyte_ends + 1] = np.where(
        is_punct[multibyte_ends],
        is_latin1_letter,
        ~np.isin(data[multibyte_ends - 1], _WIDE_SPACE_BYTES),
    )
    is_split[1:-1] |= (
        is_split[:-2]
        & (previous == ord("\n"))
        & (is_ascii_letter[1:] | (current == 0xC3))
    )
    return is_split


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe split points and return the pieces with per-text offsets."""
    data, byte_offsets = from_binary(texts)
    is_split = _find_split_points(data)
    is_split[byte_offsets] = True
    split_points = np.flatnonzero(is_split)
    return to_binary(data, split_points).view(pa.string()), np.searchsorted(
        split_points, byte_offsets
    )


def _supports_splitting(config: dict) -> bool:
    """Return whether splitting a text at safe split points leaves its token ids unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


class _Encoder:
    """Per-task tokenizer that encodes text columns as binary columns of packed token ids."""

    def __init__(self, tokenizer_json: str, type_code: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.type_code = type_code
        # Disable the word cache: it outlives the model and would leak memory in reused workers.
        if resize_cache := getattr(self.tokenizer.model, "_resize_cache", None):
            resize_cache(0)

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text in one call."""
        encoded = (
            self.tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array(
            [array(self.type_code, e.ids).tobytes() for e in encoded], pa.binary()
        )

    def _plain_words(self, words: pa.Array) -> pa.Array:
        """Encode words that need no pre-tokenization directly with the tokenizer's model."""
        alphabet = _build_byte_alphabet()
        ids = array(self.type_code)
        offsets = array("q", [0])
        for chunk in rebatch_by_size(
            [pa.record_batch({"text": padded(words, "", "|")})]
        ):
            byte_level_words = str(
                alphabet[from_binary(chunk["text"])[0]], "utf-16-le"
            ).split("|")[:-1]
            for tokens in map(self.tokenizer.model.tokenize, byte_level_words):
                ids.fromlist([token.id for token in tokens])
                offsets.append(len(ids))
        return to_binary(np.array(ids), np.array(offsets))

    def by_pieces(self, columns: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Yield the same ids as `whole` for each column, encoding each distinct word only once."""
        pieces, piece_offsets = zip(*map(_split_texts, columns))
        dict_array = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        distinct = dict_array.dictionary
        column_starts = lengths_to_offsets([len(column) for column in pieces])
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._plain_words(distinct.filter(is_plain))
        other_pieces = distinct.filter(~is_plain)
        positions = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        encoded = pa.concat_arrays([plain_ids, self.whole(other_pieces)]).take(
            positions
        )
        for column_start, text_offsets in zip(column_starts, piece_offsets):
            indices = dict_array.indices.slice(column_start, text_offsets[-1])
            ids, offsets = from_binary(encoded.take(indices))
            yield to_binary(ids, offsets[text_offsets])


def tokenize(
    docs_df: DataFrame, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each text without truncation, appending `end_id` as the only special token.

    Returns a token table with one row per input row: `doc_id`, `n_tokens` and `ids`, packed as
    unsigned 16-bit integers, or 32-bit if the vocabulary requires it. A null or empty text encodes
    to just `end_id`. `tokenizer_file` is read on the driver and defaults to `DEFAULT_TOKENIZER` in
    the directory given by the TOKENIZER_DIR environment variable.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    can_split = _supports_splitting(json.loads(tokenizer_json))
    type_code = "H" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "I"
    end_bytes = array(type_code, [end_id]).tobytes()

    def encode(batches):
        encoder = None
        for chunks in batched(rebatch_by_size(batches, size=MEGABYTE), BATCH_MEGABYTES):
            encoder = encoder or _Encoder(tokenizer_json, type_code)
            texts = [c["text"] for c in chunks]
            encoded = (
                encoder.by_pieces(texts) if can_split else map(encoder.whole, texts)
            )
            for chunk, ids in zip(chunks, encoded):
                ids = pc.binary_join_element_wise(ids, end_bytes, b"")
                yield chunk["doc_id"], pc.binary_length(ids).to_numpy() // len(
                    end_bytes
                ), ids

    return map_batches(
        select_texts(docs_df), encode, "doc_id long, n_tokens long, ids binary"
    )


def extract_token_ids(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-row offsets of a non-empty token table batch."""
    bytes_per_id = len(batch["ids"][0].as_buffer()) // batch["n_tokens"][0].as_py()
    return from_binary(batch["ids"], np.dtype(f"u{bytes_per_id}"))
