"""Access to the SentencePiece model settings that the library does not expose."""

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNIGRAM = 1
_BPE = 2
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model and its settings."""

    content: bytes
    model_type: int
    user_symbols: tuple[bytes, ...]
    character_map: bytes
    adds_space: bool
    space_as_suffix: bool
    removes_extra_spaces: bool
    escapes_spaces: bool

    @classmethod
    def read(cls, path: str) -> Self:
        """Read the model from a file on the machine that submits the job."""
        content = Path(path).read_bytes()
        fields = _fields(content)
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = (
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        return cls(
            content,
            model_type=trainer_spec.get(_MODEL_TYPE, _UNIGRAM),
            user_symbols=tuple(
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            adds_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, False)),
            removes_extra_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
            escapes_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, True)),
        )

    @property
    def is_unigram(self) -> bool:
        """Whether this is a unigram model, whose scores are log probabilities. Other models only rank pieces."""
        return self.model_type == _UNIGRAM

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The SentencePiece processor for this model."""
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def segmenter(self) -> SentencePieceProcessor:
        """A processor with all normalization disabled by appending settings that override the model's own."""
        flags = b"".join(
            bytes([field << 3, 0])
            for field in (_ADD_SPACE, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
        )
        settings = bytes([_CHARACTER_MAP << 3 | 2, 0]) + flags
        override = bytes([_NORMALIZER << 3 | 2, len(settings)]) + settings
        return SentencePieceProcessor(model_proto=self.content + override)

    @cached_property
    def pieces(self) -> list[bytes]:
        """The normalized text of each piece as bytes, indexed by id. Control and unknown pieces are empty."""
        model = self.processor

        def piece_to_bytes(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes([int(model.id_to_piece(piece_id)[1:-1], 16)])
            return (
                b""
                if model.is_control(piece_id) or model.is_unknown(piece_id)
                else model.id_to_piece(piece_id).encode()
            )

        return [piece_to_bytes(piece_id) for piece_id in range(model.get_piece_size())]

    @cached_property
    def segments_word_by_word(self) -> bool:
        """Whether words can be segmented independently because no BPE merge crosses a word boundary."""
        marker = SPACE_MARK.encode()
        crosses_boundary = (
            SPACE_MARK in piece.decode().lstrip(SPACE_MARK)
            for piece in self.pieces
            if marker in piece
        )
        return (
            self.model_type == _BPE
            and marker in self.pieces
            and not any(crosses_boundary)
        )


def _fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, raw value) pairs."""
    fields, offset = [], 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields.append((tag >> 3, value))
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
