"""Load the lookup tables of a SentencePiece BPE model from its ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE_MARK = "▁"
NO_RANK = np.iinfo(np.int32).max

# Field numbers and enum values from the model's protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_START_ID, _END_ID = 41, 42
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary and its merge tables, with the whitespace marker stored as a plain space.

    ``pairs`` indexes every possible merge by the key ``left id << 32 | right id``. ``pair_ranks``
    and ``pair_ids`` give each merge's rank and resulting piece id; their last entries are sentinels
    for pairs that cannot merge. ``neighbours`` holds the same kind of key for every character pair
    that is adjacent in some piece. ``char_ids`` is -1 for out-of-vocabulary code points.
    """

    char_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    neighbours: pd.Index
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray
    dummy_prefix: bool
    start_id: int
    end_id: int


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a lossless BPE model, meaning one with byte fallback and no input normalisation.

    Raises ``ValueError`` for any other model, because it would encode text incorrectly.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    specs = (
        dict(fields).get(field_number, b"")
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(spec)) for spec in specs
    )
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
    piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
    vocab = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if piece_types[piece_id] == _NORMAL
    }
    requirements = {
        "the BPE type": trainer.get(_MODEL_TYPE) == _BPE,
        "byte fallback": trainer.get(_BYTE_FALLBACK),
        "no character map": not any(
            x.get(_CHARACTER_MAP) for x in (normalizer, denormalizer)
        ),
        "kept spaces": not normalizer.get(_TRIM_SPACES, 1)
        and normalizer.get(_ESCAPE_SPACES, 1),
        "no user-defined or unused pieces": set(piece_types)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "a piece for each character of its pieces": set("".join(vocab)) <= vocab.keys(),
        "spaces only at the start of pieces": not trainer.get(_SPACE_AS_SUFFIX)
        and not any(" " in text.lstrip(" ") for text in vocab),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(
            f"{path} is not supported: a model must have {', '.join(unmet)}"
        )

    scores = [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    ranks = np.unique(np.negative(scores), return_inverse=True)[1]
    merges = {
        vocab[text[:split]] << 32 | vocab[text[split:]]: piece_id
        for text, piece_id in vocab.items()
        for split in range(1, len(text))
        if text[:split] in vocab and text[split:] in vocab
    }
    char_bigrams = {
        vocab[a] << 32 | vocab[b] for text in vocab for a, b in pairwise(text)
    }
    merged_ids = np.array(list(merges.values()), np.int32)
    code_point_to_id = {
        ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
    }
    char_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
    char_ids[list(code_point_to_id)] = list(code_point_to_id.values())

    def decode_piece(text: str, piece_type: int) -> bytes:
        if piece_type == _BYTE:
            return bytes.fromhex(text[3:5])
        if piece_type == _UNKNOWN:
            return trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        return b"" if piece_type == _CONTROL else text.encode()

    return PieceModel(
        char_ids=char_ids,
        byte_ids=np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        ),
        pairs=pd.Index(list(merges), dtype=np.int64),
        neighbours=pd.Index(sorted(char_bigrams), dtype=np.int64),
        pair_ranks=np.append(ranks[merged_ids], NO_RANK),
        pair_ids=np.append(merged_ids, np.int32(-1)),
        surfaces=pa.array(
            list(map(decode_piece, texts, piece_types)), pa.large_binary()
        ),
        opens_word=np.array([text in vocab and text[0] == " " for text in texts]),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        start_id=trainer.get(_START_ID, 1),
        end_id=trainer.get(_END_ID, 2),
    )
