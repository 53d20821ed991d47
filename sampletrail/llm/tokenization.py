"""SentencePiece encoding and decoding of DataFrame columns, producing the same ids as the sentencepiece library.

Each task pre-tokenizes its texts at boundaries that no piece can span, which yields roughly word-sized chunks.
Each distinct chunk is segmented by backtracking (``piece_model.Segmenter``) and cached. No shuffle is required.
"""

import codecs
import os
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sampletrail.llm.batches import cache_per_worker, text_or_empty, with_arrow_columns
from sampletrail.llm.piece_model import SPACE_MARK, PieceType, PieceModel, Segmenter

MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_STRETCHES = 400_000
LONGEST_REMEMBERED = 64


def load_default_model(folder: str | None = None) -> PieceModel:
    """Load the default tokenizer model from ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {MODEL_FILE}")
    return PieceModel.load(os.path.join(folder, MODEL_FILE))


def encode(
    df: DataFrame,
    model: PieceModel,
    text: str = "text",
    ids: str = "ids",
    decoded: str | None = None,
) -> DataFrame:
    """Add an ``ids`` column (``array<int>``) with the token ids of each full text, without BOS or EOS ids.

    If ``decoded`` is set, a column of that name is added in the same pass with the result of ``decode`` on the ids.

    Null or empty text yields an empty array. Out-of-vocabulary characters fall back to the ids of their UTF-8 bytes.
    Literal control pieces in the input, such as ``</s>``, are treated as ordinary text.
    """
    get_codec = cache_per_worker(df.sparkSession, PieceCodec(model))

    def encode_batch(texts: pa.Array) -> list:
        encoded = get_codec().encode(texts)
        return [encoded, get_codec().decode_all(encoded)] if decoded else [encoded]

    schema = f"`{ids}` array<int>" + (f", `{decoded}` string" if decoded else "")
    return with_arrow_columns(df, encode_batch, [text_or_empty(text)], schema)


def decode(
    df: DataFrame, model: PieceModel, ids: str = "ids", text: str = "decoded"
) -> DataFrame:
    """Decode each array of token ids into the column named by ``text``.

    A null array decodes to an empty string. Control ids are skipped, and each invalid UTF-8 byte is
    replaced with U+FFFD. Null and out-of-vocabulary ids are treated as the unknown piece.
    """
    get_codec = cache_per_worker(df.sparkSession, PieceCodec(model))
    return with_arrow_columns(
        df,
        lambda sequences: [get_codec().decode_all(sequences)],
        [col(ids)],
        f"`{text}` string",
    )


class PieceCodec:
    """Executor-side encoder and decoder. Lookup tables are built lazily, so only the model is serialized."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts, treating the space mark as a space and adding the model's leading space, if any."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self.model.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return self.encode_verbatim(texts)

    def encode_verbatim(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts without normalization, so that they round-trip exactly through ``spell``."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )

        dict_encoded = chunks.dictionary_encode()
        get_cached = self._remembered.get
        chunk_ids = [
            get_cached(chunk) or self._packed_ids(chunk)
            for chunk in dict_encoded.dictionary.to_pylist()
        ]
        packed, packed_offsets = _get_bytes_and_offsets(
            pa.array(chunk_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        id_offsets = packed_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), packed.view(np.int32)
        )

    def decode_all(self, sequences: pa.ListArray) -> list[str]:
        """Apply ``decode`` to each sequence of token ids."""
        flat_ids = sequences.flatten().fill_null(-1).to_numpy()
        end_offsets = np.cumsum(sequences.value_lengths().fill_null(0).to_numpy())
        return [
            self.decode(sequence) for sequence in np.split(flat_ids, end_offsets)[:-1]
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, stripping the leading space added by ``encode``."""
        ids = np.where(
            (ids < 0) | (ids >= len(self._kinds)),
            self.model.kinds.index(PieceType.UNKNOWN),
            ids,
        )
        is_control = self._kinds[ids] == PieceType.CONTROL
        text = "".join(
            self.spell(run) for run in np.split(ids, np.flatnonzero(is_control))
        )
        if (
            text
            and self.model.leading_space
            and self._kinds[ids[is_control.argmin()]] == PieceType.NORMAL
        ):
            return text.removeprefix(" ")
        return text

    def spell(self, ids: np.ndarray, with_controls: bool = False) -> str:
        """Concatenate the pieces for valid token ids. Control pieces are omitted unless ``with_controls`` is set."""
        piece_bytes = (
            self._spellings_with_controls if with_controls else self._spellings
        )
        return b"".join(piece_bytes[ids].tolist()).decode(
            errors=self._replace_each_byte
        )

    def _packed_ids(self, chunk: str) -> bytes:
        ids, piece_ids = array("i"), self._piece_ids
        for piece in self._segmenter.split(chunk):
            if piece in piece_ids:
                ids.append(piece_ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        packed = ids.tobytes()
        if len(self._remembered) >= REMEMBERED_STRETCHES:
            # Evict the newest cache entries, since the chunks seen first tend to be the most frequent.
            for _ in range(REMEMBERED_STRETCHES // 4):
                self._remembered.popitem()
        if len(chunk) <= LONGEST_REMEMBERED:
            self._remembered[chunk] = packed
        return packed

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        return self.model.ids(PieceType.NORMAL)

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = self.model.ids(PieceType.BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(
            {
                piece: self.model.scores[token_id]
                for piece, token_id in self._piece_ids.items()
            }
        )

    @cached_property
    def _may_join(self) -> np.ndarray:
        """Lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
        table = np.zeros((256, 256), bool)
        table[:, 0x80:0xC0] = True
        # The 0xFF separator never occurs in valid UTF-8, so pairs that contain it have no effect.
        vocab_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, self._piece_ids)), np.uint8
        )
        table[vocab_bytes[:-1], vocab_bytes[1:]] = True
        return table.ravel()

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array(self.model.kinds, np.int8)

    @cached_property
    def _spellings(self) -> np.ndarray:
        piece_bytes = self._spellings_with_controls.copy()
        piece_bytes[self._kinds == PieceType.CONTROL] = b""
        return piece_bytes

    @cached_property
    def _spellings_with_controls(self) -> np.ndarray:
        piece_bytes = np.array([piece.encode() for piece in self.model.pieces], object)
        piece_bytes[self._kinds == PieceType.UNKNOWN] = self.model.unknown_text.encode()
        for byte, token_id in enumerate(self._byte_ids):
            piece_bytes[token_id] = bytes([byte])
        return piece_bytes

    @cached_property
    def _replace_each_byte(self) -> str:
        """Register a per-byte error handler and return its name. The built-in emits one U+FFFD per invalid sequence."""
        codecs.register_error("replace-each-byte", lambda error: ("�", error.start + 1))
        return "replace-each-byte"


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
