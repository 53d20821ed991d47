"""SentencePiece BPE vocabulary loading and exact segmentation by backtracking.

Greedy BPE merging yields the unique segmentation in which every adjacent pair of pieces is *compatible*:
running BPE on their concatenation returns the same two pieces. It can therefore be found left to right, trying
the longest piece first and backtracking when no compatible piece follows (van Antwerpen and Neubeck, 2024).
"""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from math import inf
from pathlib import Path

import ahocorasick

SPACE_MARK = "▁"
REMEMBERED_PAIRS = 400_000


class PieceType(IntEnum):
    """Piece types, with the enum values used in SentencePiece model files."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary, indexed by piece id. Normal pieces use plain spaces instead of ``SPACE_MARK``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[PieceType, ...]
    leading_space: bool
    unknown_text: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. Raise ``ValueError`` if this package cannot reproduce its encoding exactly."""
        model_proto = _fields(Path(path).read_bytes())
        entries = map(_fields, model_proto[1])
        trainer_spec = _fields(model_proto[2][0])
        normalizer_spec = _fields(model_proto[3][0])

        def get_field(message: dict, field_number: int, default: object) -> object:
            return message[field_number][-1] if message[field_number] else default

        pieces, scores, piece_types = [], [], []
        for entry in entries:
            piece_types.append(PieceType(get_field(entry, 3, PieceType.NORMAL)))
            pieces.append(entry[1][0].decode().replace(SPACE_MARK, " "))
            scores.append(struct.unpack("<f", get_field(entry, 2, bytes(4)))[0])
        requirements = {
            "be of type BPE": get_field(trainer_spec, 3, 1) == 2,
            "have byte fallback": get_field(trainer_spec, 35, False),
            "mark spaces before words": get_field(normalizer_spec, 5, True)
            and not get_field(trainer_spec, 24, False),
            "leave text unnormalised": not get_field(normalizer_spec, 2, b"")
            and not get_field(normalizer_spec, 4, True),
            "have no user-defined or unused pieces": not {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & set(piece_types),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"{path} must {' and '.join(unmet)}")
        unknown_text = get_field(trainer_spec, 44, " ⁇ ".encode()).decode()
        return cls(
            tuple(pieces),
            tuple(scores),
            tuple(piece_types),
            bool(get_field(normalizer_spec, 3, True)),
            unknown_text,
        )

    def ids(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }


class Segmenter:
    """Splits text into the same pieces as BPE merging. Each out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._compatible: dict[tuple[str, str], bool] = {}
        self._matcher = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces in linear time."""
        longest_match = [*text, ""]
        length = len(text)
        pair_cache = self._compatible
        for last_index, (offset, piece) in (
            self._matcher.iter(text) if self._matcher else ()
        ):
            longest_match[last_index - offset] = piece

        # Only one compatible sequence reaches each position, so a failed position never needs to be retried.
        failed_bitset = bytearray(length // 8 + 1)
        pieces, start, piece = [""], 0, longest_match[0]
        while start < length:
            if not piece:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)
            end = start + len(piece)
            pair = (pieces[-1], piece)
            is_valid = not failed_bitset[end >> 3] >> (end & 7) & 1 and pair_cache.get(
                pair
            )
            if is_valid or is_valid is None and self._check(pair):
                pieces.append(piece)
                start, piece = end, longest_match[end]
            else:
                piece = self._shorter(piece)
        return pieces[1:]

    def _shorter(self, piece: str) -> str:
        piece = piece[:-1]
        while len(piece) > 1 and piece not in self._scores:
            piece = piece[:-1]
        return piece

    def _check(self, pair: tuple[str, str]) -> bool:
        """Check and cache whether BPE reproduces the pair. The first piece is empty at the start of a text."""
        if len(self._compatible) >= REMEMBERED_PAIRS:
            self._compatible.clear()
        self._compatible[pair] = self._merged("".join(pair)) == [
            piece for piece in pair if piece
        ]
        return self._compatible[pair]

    def _merged(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no pair is in the vocabulary."""
        get_score, parts = self._scores.get, list(text)
        pair_scores = [get_score(text[i : i + 2], -inf) for i in range(len(text) - 1)]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], -inf)
        return parts


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: ints for varints, raw bytes otherwise."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + length])
            offset += length
    return fields
