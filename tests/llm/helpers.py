"""Synthetic texts and row-at-a-time reference implementations of the operators."""

import random
import re
import struct
from collections import Counter
from functools import cache

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchform.llm.queries import vocabulary_file
from tests.helpers import create_df

# Synthetic edge cases: null, empty, whitespace-only, non-Latin scripts, combining marks and markup.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "  Two\u00a0 words\u2003\n\nand\x0bmore \n x\x1fy\x00z  ",
    "İ. ΟΔΟΣ straße e\u0301 \u0301x don't 'S I'll 12ab34,5",
    "日本語のテキスト\u3000 です 🙂🙂\n한글",
    "<|endoftext|> <s>x</s> <unk>",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def create_document_df(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), *conflicting_columns
    )


def to_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_bytes(name: str, text: str | None, eos_id: int) -> bytes:
    ids = [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(
    fingerprints: list[int], max_distance: int = 4
) -> dict[int, frozenset]:
    """Map each unsigned fingerprint to its connected component by comparing all pairs."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components |= dict.fromkeys(component, frozenset(component))
    return components


def reference_deduplicate_substrings(
    rows: list[tuple], window_size: int = 50
) -> list[list[str]]:
    """Return each document's words, dropping windows also found in a document with a lower id."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]

    def get_windows(doc_id: int | None, words: list[str]) -> list[str]:
        starts = range(0 if doc_id is None else len(words) - window_size + 1)
        return [" ".join(words[start : start + window_size]) for start in starts]

    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for passage in get_windows(doc_id, words):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    deduplicated = []
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i, text in enumerate(get_windows(doc_id, words))
            if min_doc_ids[text] < doc_id
        ]
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + window_size)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated
