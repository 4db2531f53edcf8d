"""Encode a corpus to SentencePiece token ids with streaming Viterbi search, and decode them."""

import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matchform.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    chunk_slices,
    from_byte_buffer,
    map_texts,
)
from matchform.llm.fragments import FragmentCache, once_per_worker
from matchform.llm.piece_lattice import PieceLattice

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# Field numbers and enum values from the SentencePiece model protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, token ``ids`` and a ``lossless`` flag.

    The ids match the ``sentencepiece`` library for unigram and BPE models without user-defined
    symbols. ``lossless`` is true if decoding them reproduces the text. A round trip is lossy when
    the normalizer changes the text, a character has neither a piece nor a byte fallback, or the
    text contains U+2581, which is indistinguishable from a space.

    Null text is treated as empty and produces no ids. Rows are encoded independently without a
    shuffle, so null and duplicate ``doc_id`` values pass through and empty input returns no rows.
    Other columns are ignored.
    """
    get_codec = _shared_codec(documents.sparkSession, model_file)

    def encode(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        ids = get_codec().encode(texts)
        lossless = pc.equal(get_codec().decode(ids), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    encoded = map_texts(encode, "text", "ids array<int>, lossless boolean")
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and ``text``.

    A null array decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = _shared_codec(encoded.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in chunk_slices(ids.offsets.to_numpy()):
                yield get_codec().decode(ids[chunk])

    return encoded.select("doc_id", decode("ids").alias("text"))


class PieceCodec:
    """Batch encoder and decoder for one model. Uses ``sentencepiece`` only for normalization."""

    def __init__(self, model: bytes):
        pieces, model_type, self._dummy_prefix = _parse_model(model)
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id, (text, score, piece_type) in enumerate(pieces):
            surface = b""
            if piece_type == _NORMAL:
                self._ids[text], scores[text] = piece_id, score
                surface = text.replace(SPACE_MARK, " ").encode()
            elif piece_type == _BYTE:
                surface = bytes.fromhex(text[3:5])
                self._byte_ids[surface[0]] = piece_id
            elif piece_type == _UNKNOWN:
                self._unknown_id = piece_id
                surface = UNKNOWN_TEXT.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lattice = PieceLattice(scores, merging=model_type == _BPE)
        self._separable = self._separable_bytes()
        self._cache = FragmentCache(
            lambda fragments: map(self._encode_fragment, fragments)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        normalized = pa.array(
            [self._normalize(text) for text in raw_texts], pa.binary()
        )
        data, offsets = self._cache.translate(normalized, self._may_cut)
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view("<i4")
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = ids.flatten().fill_null(-1).to_numpy()
        tokens = np.where(
            (tokens >= 0) & (tokens < len(self._surfaces)), tokens, self._unknown_id
        )
        data, offsets = to_byte_buffer(self._surfaces.take(tokens))
        texts = from_byte_buffer(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        prefix = b" " if self._dummy_prefix else b""
        decoded = [
            text.removeprefix(prefix).decode(errors="replace")
            for text in texts.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    def _encode_fragment(self, fragment: str) -> bytes:
        ids = []
        for piece in self._lattice.split(fragment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return struct.pack(f"<{len(ids)}i", *ids)

    def _separable_bytes(self) -> np.ndarray:
        """Build a lookup table of the byte pairs that text can safely be split between.

        A safe split point is a character boundary that no piece spans. All lattice paths converge
        there regardless of context, so the fragment between two split points is searched only once.
        Without byte fallback, consecutive unknown characters collapse into one id, so a split point
        must also be adjacent to a known ASCII character.
        """
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        if not self._byte_ids:
            is_known = np.array(
                [byte < 0x80 and chr(byte) in self._ids for byte in range(256)]
            )
            separable &= is_known | is_known[:, None]
        # 0xFF never occurs in UTF-8, so it is a safe delimiter between pieces.
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, self._ids)), np.uint8)
        separable[piece_bytes[:-1], piece_bytes[1:]] = False
        return separable.ravel()

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]


def _shared_codec(spark: SparkSession, model_file: str) -> Callable[[], PieceCodec]:
    model = Path(model_file).read_bytes()
    pieces, model_type, _ = _parse_model(model)
    piece_types = {piece_type for _, _, piece_type in pieces}
    if model_type not in (_UNIGRAM, _BPE) or piece_types - {
        _NORMAL,
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    }:
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces work"
        )
    return once_per_worker(spark, PieceCodec, model)


def _parse_model(model: bytes) -> tuple[list[tuple[str, float, int]], int, bool]:
    """Return each piece's (text, score, type), the model type and the ``add_dummy_prefix`` flag."""
    pieces = []
    specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
    for field_number, message in _iter_protobuf_fields(model):
        if field_number == _PIECES:
            piece = dict(_iter_protobuf_fields(message))
            [score] = struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))
            pieces.append(
                (piece[_PIECE_TEXT].decode(), score, piece.get(_PIECE_TYPE, _NORMAL))
            )
        elif field_number in specs:
            specs[field_number].update(_iter_protobuf_fields(message))
    dummy_prefix = bool(specs[_NORMALIZER_SPEC].get(_ADD_DUMMY_PREFIX, True))
    return pieces, specs[_TRAINER_SPEC].get(_MODEL_TYPE, _UNIGRAM), dummy_prefix


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        value, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
        if wire_type:
            value, pos = message[pos : pos + value], pos + value
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
