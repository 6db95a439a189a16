"""Load SentencePiece models and derive the piece costs used to build lattices.

In a unigram model, a piece's cost is its negative log probability, summed along a path.

A BPE model always applies the best-ranked available merge, leftmost first. It therefore produces
the segmentation whose merges, sorted by rank and position, are lexicographically smallest. A
piece's cost is thus the list of merges that build it, and costs are combined by merging these
lists, so the same Viterbi recursion reproduces the BPE segmentation exactly.
"""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# A merge is encoded as rank * PLACES + position, so lattice words must be shorter than this.
PLACES = 1024

# Field numbers and enum values from the model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_KIND, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
# Appending this to a serialized model disables the three normalizer rules above.
_NO_NORMALIZER = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model serialized with each task. Uses literal spaces instead of U+2581."""

    proto: bytes
    is_bpe: bool
    # The prefix the normalizer prepends, and whether it makes any other changes to the text.
    prefix: str
    rewrites_text: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Read a `.model` file. Models with user-defined or unused pieces are refused."""
        proto = Path(path).read_bytes()
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, message in _fields(proto):
            fields = dict(_fields(message))
            if field_number in specs:
                specs[field_number] |= fields
            elif field_number == _PIECE and fields.get(_PIECE_KIND) in (
                _USER_DEFINED,
                _UNUSED,
            ):
                raise ValueError("user-defined and unused pieces are not supported")
        trainer, rules = specs.values()
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models with leading spaces are supported"
            )
        rewrites_text = bool(
            rules.get(_CHARACTER_MAP) or rules.get(_SQUEEZE_SPACES, True)
        )
        return cls(
            proto,
            model_type == _BPE,
            " " * rules.get(_DUMMY_PREFIX, True),
            rewrites_text,
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalization, treating nulls as empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.rewrites_text:
            texts = pa.array(
                map(self.processor().normalize, texts.to_pylist()), pa.string()
            )
        else:
            prefixes = pc.if_else(pc.equal(texts, ""), "", self.prefix)
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    def processor(self, normalizing: bool = True) -> SentencePieceProcessor:
        """Create a SentencePiece processor, with normalization off if `normalizing` is false."""
        return SentencePieceProcessor(
            model_proto=self.proto + _NO_NORMALIZER * (not normalizing)
        )

    def piece_costs(self) -> list[tuple[str, int, float | list[int]]]:
        """Return the text, id and cost of each piece that can appear in an encoding."""
        sp = self.processor()
        ids = [
            piece_id
            for piece_id in range(sp.get_piece_size())
            if not (
                sp.is_control(piece_id)
                or sp.is_unknown(piece_id)
                or sp.is_byte(piece_id)
            )
        ]
        pieces = [piece.replace(_SPACE_MARK, " ") for piece in sp.id_to_piece(ids)]
        scores = dict(zip(pieces, sp.get_score(ids)))
        if not self.is_bpe:
            return [
                (piece, piece_id, -score)
                for piece_id, (piece, score) in zip(ids, scores.items())
            ]
        score_ranks = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        ranks = {piece: score_ranks[score] for piece, score in scores.items()}
        costs = [
            (piece, piece_id, _merges(piece, ranks))
            for piece_id, piece in zip(ids, scores)
        ]
        return [row for row in costs if row[2] is not None]

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each piece, indexed by id."""
        sp = self.processor()

        def decode_piece(piece_id: int) -> bytes:
            piece = sp.id_to_piece(piece_id)
            if sp.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            if sp.is_control(piece_id) or sp.is_unknown(piece_id):
                return sp.decode([piece_id]).encode()
            return piece.replace(_SPACE_MARK, " ").encode()

        return [decode_piece(piece_id) for piece_id in range(sp.get_piece_size())]


def _merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build `piece` from its characters, or None if unreachable."""
    symbols, merges = list(piece), []
    while len(symbols) > 1:
        pairs = enumerate(map("".join, pairwise(symbols)))
        candidates = [(ranks[pair], pos) for pos, pair in pairs if pair in ranks]
        if not candidates:
            return None
        rank, pos = min(candidates)
        if rank > ranks[piece]:
            raise ValueError(
                f"the piece {piece!r} outranks its parts, unlike in any trained BPE"
            )
        merges.append(rank * PLACES + sum(map(len, symbols[:pos])))
        symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
    return merges


def _fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs."""
    fields, pos = [], 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields.append((field_number, value))
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
