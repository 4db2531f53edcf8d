"""Encode text as little-endian uint32 token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchform.llm.arrays import from_byte_buffer
from matchform.llm.fragments import FragmentCache, once_per_worker

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

Encoder = Callable[[pa.Array], pa.Array]

# Tokenizer steps that split at every ``word_ends`` boundary and use no context across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# Steps that do not split the text and also use no context across word boundaries.
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def load_encoder(spark: SparkSession, tokenizer_file: str, end_id: int) -> Encoder:
    """Return an executor-side function that tokenizes texts and appends ``end_id`` to each.

    Nulls are treated as empty strings. No special tokens are added, and any that appear in the
    input are encoded as plain text. ``tokenizer_file`` is read on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_tokenizer = once_per_worker(spark, CachingTokenizer, tokenizer_json)
    return lambda texts: get_tokenizer().encode(texts, end_id)


class CachingTokenizer:
    """A ``tokenizers`` wrapper that caches token ids so each distinct word is encoded once.

    Falls back to encoding whole texts unless the tokenizer is known to encode words independently.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_fragments(fragments: list[str]) -> list[bytes]:
            encodings = tokenizer.encode_batch_fast(fragments, add_special_tokens=False)
            return [
                struct.pack(f"<{len(encoding)}I", *encoding.ids)
                for encoding in encodings
            ]

        self._cache = FragmentCache(encode_fragments)
        self._may_cut = (
            word_ends
            if _encodes_words_independently(json.loads(tokenizer_json))
            else _no_split_points
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        data, offsets = self._cache.translate(texts, self._may_cut)
        ids = np.insert(data.view(ID_TYPE), offsets[1:] // ID_BYTES, end_id)
        return from_byte_buffer(ids, offsets + ID_BYTES * np.arange(len(offsets)))


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries between adjacent bytes of UTF-8 text.

    A boundary falls after a word that ends in an ASCII letter, before the start of a whitespace
    run, and after a line feed between two non-whitespace characters.
    """
    is_ascii = data < 0x80
    is_letter = (data | 0x20) - ord("a") < 26
    is_line_feed = data == ord("\n")
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_non_space = data > ord(" ")
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= data[:-2] - 0xE1 > 2
    is_boundary = is_letter[:-1] & (is_ascii & ~is_letter)[1:]
    is_boundary |= is_non_space[:-1] & (is_line_feed | (data == ord(" ")))[1:]
    is_boundary[1:] |= (
        is_non_space[:-2] & is_line_feed[1:-1] & (is_non_space & is_ascii)[2:]
    )
    return is_boundary


def _no_split_points(data: np.ndarray) -> np.ndarray:
    return np.zeros_like(data[1:], bool)


def _encodes_words_independently(config: dict) -> bool:
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := config.get(stage):
            steps += step.get(steps_key, [step])

    def match_steps(known_steps: tuple[dict, ...]) -> list[bool]:
        return [
            any(spec.items() <= step.items() for spec in known_steps) for step in steps
        ]

    return (
        any(match_steps(_SPLITTING_STEPS))
        and all(match_steps(_SPLITTING_STEPS + _LOCAL_STEPS))
        and all(token["special"] for token in config.get("added_tokens", []))
        and not config["model"].get("dropout")
    )
