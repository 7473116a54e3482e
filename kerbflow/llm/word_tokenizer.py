"""Batch word encoding with a byte-level BPE file from the `tokenizers` library.

Offset tracking in `tokenizers` costs more than the BPE merges themselves, so ordinary words are concatenated and
encoded by tiktoken with the same vocabulary. Both produce the same ids as long as the file lists its merges in token
id order, as it does after training. All other words fall back to the original tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbflow.llm.token_ids import ID_BYTES, ID_TYPE, SPLIT_PATTERN

# Ordinary words are short, with leading but no trailing whitespace, so tokens never span concatenated words.
ORDINARY_WORD_PATTERN = r"^[ \n][^\pZ\pC]+$"
MAX_ORDINARY_WORD_LENGTH = 256


def load_byte_level_definition(path: str | Path) -> str:
    """Load a tokenizer's JSON definition and validate that `WordTokenizer` supports it."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    pre_tokenizer = tokenizer.pre_tokenizer
    model = json.loads(definition)["model"]
    merged_ids = [
        model["vocab"].get("".join(pair), -1) for pair in model.get("merges", ())
    ]
    merges_sorted = merged_ids and all(
        first < second for first, second in pairwise(merged_ids)
    )
    is_supported = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer is not None or not is_supported or not merges_sorted:
        raise ValueError(
            f"{path} must hold a byte-level BPE with merges in id order, and no normalizer or prefix"
        )
    return definition


class WordTokenizer:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        # Words are cached by the caller, and the model's own cache would outlive it in a reused worker.
        self._tokenizer.model._resize_cache(0)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Visible Latin-1 characters map to their own byte; code points from U+0100 map to the other bytes in order.
        non_printable_bytes = sorted(
            set(range(256)) - set(map(ord, ByteLevel.alphabet()))
        )
        to_latin = dict(enumerate(non_printable_bytes, start=256))
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False).items()
        ranks = {
            token.translate(to_latin).encode("latin-1"): rank
            for token, rank in vocabulary
        }
        self._merger = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.bincount(list(ranks.values()), list(map(len, ranks)))

    def encode(self, words: Sequence[str]) -> Iterator[bytes]:
        """Yield the packed token ids for each word."""
        texts = pa.array(words, pa.large_string())
        ordinary_mask = pc.match_substring_regex(texts, ORDINARY_WORD_PATTERN)
        ordinary_mask = pc.and_(
            ordinary_mask,
            pc.less_equal(pc.binary_length(texts), MAX_ORDINARY_WORD_LENGTH),
        )
        for added_token in self._added:
            ordinary_mask = pc.and_not(
                ordinary_mask, pc.match_substring(texts, added_token)
            )
        batch_encoded = self._encode_together(texts.filter(ordinary_mask))
        for word, is_ordinary in zip(
            words, ordinary_mask.to_numpy(zero_copy_only=False).tolist()
        ):
            yield next(batch_encoded) if is_ordinary else self._encode_alone(word)

    def _encode_together(self, words: pa.Array) -> Iterator[bytes]:
        ids = self._merger.encode_to_numpy(
            "".join(words.to_numpy(zero_copy_only=False))
        )
        word_ends = pc.binary_length(words).to_numpy().cumsum()
        ends = (
            np.searchsorted(self._token_bytes[ids].cumsum(), word_ends, side="right")
            * ID_BYTES
        )
        packed = ids.astype(ID_TYPE).tobytes()
        return (packed[start:end] for start, end in pairwise([0, *ends.tolist()]))

    def _encode_alone(self, word: str) -> bytes:
        return np.array(
            self._tokenizer.encode(word, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()
