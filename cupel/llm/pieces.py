"""Encode documents as SentencePiece token IDs and decode them back to text."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cupel.llm.batches import with_batch_columns, split_bytes, numbered, pack_text_bytes
from cupel.llm.columns import text_or_empty
from cupel.llm.piece_models import BYTE, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from cupel.llm.segmenter import Segmenter

# Approximate memory limit for each worker's cache of token IDs by text chunk.
REMEMBERED_BYTES = 64 << 20
_ENTRY_BYTES = 130


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    *,
    verify: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document's full text, adding ``token_ids`` (identical to SentencePiece's) and ``n_tokens``.

    If ``verify`` is set, also decode the IDs in the same pass and report in ``round_trip`` whether the text matches.

    No BOS or EOS tokens are added, and null or empty text produces no IDs. As in SentencePiece, U+2581 is
    treated as a space. All rows are preserved, and output columns overwrite existing columns of the same name.
    """
    broadcast = _broadcast_model(documents, model)

    def encode_batch(texts: pa.Array) -> dict:
        ids = _get_or_build(broadcast, Encoder).encode(texts)
        result = {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
        if verify:
            result["round_trip"] = pc.equal(
                _get_or_build(broadcast, Decoder).decode(ids), texts.cast(pa.binary())
            )
        return result

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_batch_columns(
        documents, encode_batch, schema, F.make_valid_utf8(text_or_empty(text_column))
    )


def decode_documents(
    documents: DataFrame,
    model: PieceModel,
    *,
    ids_column: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Decode each document's token IDs to text in the column ``into``, overwriting it if it exists.

    Null or empty arrays decode to an empty string, and BOS and EOS tokens are skipped. Null or out-of-vocabulary
    IDs decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD. All rows are preserved.
    """
    broadcast = _broadcast_model(documents, model)

    def decode_batch(ids: pa.ListArray) -> dict:
        return {into: _get_or_build(broadcast, Decoder).decode(ids)}

    decoded_df = with_batch_columns(
        documents,
        decode_batch,
        f"`{into}` binary",
        F.coalesce(F.col(ids_column), F.array()),
    )
    return decoded_df.withColumn(
        into, F.make_valid_utf8(F.col(f"`{into}`").cast("string"))
    )


def _broadcast_model(documents: DataFrame, model: PieceModel) -> Broadcast:
    """Broadcast the model with an empty cache, so each worker can reuse its encoder and decoder across tasks."""
    return documents.sparkSession.sparkContext.broadcast((tuple(model), {}))


def _get_or_build(broadcast: Broadcast, kind: type):
    model_fields, cache = broadcast.value
    if kind.__name__ not in cache:
        cache[kind.__name__] = kind(PieceModel(*model_fields))
    return cache[kind.__name__]


class Encoder:
    """Encodes batches of texts.

    If two characters are never adjacent in any piece, every segmentation has a token boundary between them.
    Texts are split into chunks at these boundaries, and each distinct chunk is run through the segmenter only once.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = Segmenter(model)
        self._normalizer = (
            SentencePieceProcessor(model_proto=model.normalizer)
            if model.normalizer
            else None
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        normal_pieces = [
            piece.encode()
            for piece, kind in zip(model.pieces, model.kinds, strict=True)
            if kind == NORMAL
        ]
        for pair in {pair for piece in normal_pieces for pair in zip(piece, piece[1:])}:
            can_split[pair] = False
        if BYTE not in model.kinds:
            # Without byte fallback, consecutive unknown characters form a single piece and must not be split.
            unknown_bytes = np.setdiff1d(
                np.arange(256), [piece[0] for piece in normal_pieces if len(piece) == 1]
            )
            can_split[np.ix_(unknown_bytes, unknown_bytes)] = False
        self._may_cut = can_split.reshape(-1)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        data, text_offsets = pack_text_bytes(self._normalized(texts))
        byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[byte_values[:-1] << 8 | byte_values[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunk_indices, unique_chunks = numbered(split_bytes(data, chunk_offsets))
        encoded_chunks = [
            self._known.get(chunk) or self._learn(chunk)
            for chunk in unique_chunks.to_numpy(False)
        ]
        ids, offsets = pack_text_bytes(
            pa.array(encoded_chunks, pa.large_binary()).take(chunk_indices)
        )
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
            np.frombuffer(ids, np.int32),
        )

    def _learn(self, chunk: bytes) -> bytes:
        if self._known_bytes > REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        ids = self._known[chunk] = array(
            "i", self._segmenter.encode(chunk.decode())
        ).tobytes()
        self._known_bytes += len(chunk) + len(ids) + _ENTRY_BYTES
        return ids

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._normalizer is not None:
            return pc.replace_substring(
                pa.array(self._normalizer.normalize(texts.to_pylist())), SPACE_MARK, " "
            )
        if self._model.collapses_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
        if self._model.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")


class Decoder:
    """Decodes batches of token ID lists with a vectorized lookup of each piece's bytes."""

    def __init__(self, model: PieceModel):
        def get_surface_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return (
                {NORMAL: piece, UNKNOWN: model.unknown_surface}.get(kind, "").encode()
            )

        # The second half of the lookup table holds start-of-text variants, without the space added by encoding.
        start_pieces = [
            piece.removeprefix(" " * (model.adds_space or model.collapses_spaces))
            for piece in model.pieces
        ]
        self._surfaces = pa.array(
            map(get_surface_bytes, model.pieces + start_pieces, model.kinds * 2),
            pa.binary(),
        )
        self._is_visible = pc.binary_length(self._surfaces).to_numpy() > 0
        self._size = len(model.pieces)
        self._unknown_id = model.kinds.index(UNKNOWN)

    def decode(self, batch: pa.ListArray) -> pa.Array:
        """Return the decoded bytes for each list of token IDs."""
        raw_ids = batch.flatten().fill_null(-1).to_numpy()
        offsets = batch.offsets.to_numpy() - batch.offsets[0].as_py()
        ids = np.where(
            (raw_ids >= 0) & (raw_ids < self._size), raw_ids, self._unknown_id
        )
        visible_positions = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += self._size
        data, piece_offsets = pack_text_bytes(self._surfaces.take(ids))
        return split_bytes(data, piece_offsets[offsets]).cast(pa.binary())
