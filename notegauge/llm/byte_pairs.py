"""Byte-level BPE encoding and decoding, vectorized with length-bucketed NumPy matrices.

The distinct pieces (pre-tokens) in a batch form the rows of padded matrices. Each iteration merges
the leftmost lowest-rank pair in every row and shifts the rest left; finished rows are removed.
Pre-tokenization uses the Unicode 16 letter and number categories to match tiktoken.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from notegauge.llm.tasks import map_batches, select_texts

# Matches contractions, words, numbers, punctuation and whitespace. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. Pre-tokenization treats them as unassigned code points.
_NEWER_UNICODE_PATTERN = regex.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)
_UNASSIGNED = "\uffff"
_ASCII = bytes(range(128))

_BUCKET_EDGES = (0, 6, 9, 12, 16, 24, 64, 512)
# Sentinel for padding and for "no merge". It is larger than any valid rank.
_NO_TOKEN = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
_PACKED_ID_DTYPE = np.dtype("<u4")


class Vocabulary(NamedTuple):
    """BPE tokens, their ranks (which are also their ids), and a hash table of mergeable pairs.

    ``tokens`` is indexed by id. Its last entry is an empty token used for unknown ids.
    """

    ranks: dict[bytes, int]
    tokens: pa.BinaryArray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    split_pattern: str

    @classmethod
    def load(cls, path: str | Path, split_pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from ranks. Two tokens merge if their concatenation is a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        table_size = 4 << len(merges).bit_length()
        keys = np.full(table_size, _EMPTY_SLOT, np.int64)
        values = np.full(table_size, _NO_TOKEN, np.int32)
        for key, slot in zip(
            merges, _hash_to_slots(np.fromiter(merges, np.int64), table_size).tolist()
        ):
            while keys[slot] != _EMPTY_SLOT:
                slot = (slot + 1) % table_size
            keys[slot], values[slot] = key, merges[key]
        tokens = [b""] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        return cls(
            dict(ranks), pa.array(tokens, pa.binary()), keys, values, split_pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of ids using linear probing."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = _hash_to_slots(keys, len(self.pair_keys))
        slot_keys = self.pair_keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.pair_keys)
            slot_keys = self.pair_keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return self.pair_ranks[slots].reshape(left.shape)


def _hash_to_slots(keys: np.ndarray, table_size: int) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(65 - table_size.bit_length())).view(np.int64)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each text to ``doc_id, n_tokens, ids``, without special tokens or a shuffle.

    ``ids`` is an array or, if ``packed``, a binary of little-endian uint32 values. Null or empty
    texts produce no tokens. Texts are not truncated, and rank ties merge the leftmost pair first.
    Each input row produces one output row, including duplicates and rows with a null id.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            ids = encode_texts(
                batch["text"].to_pylist(), Vocabulary(*broadcast_vocab.value)
            )
            yield [
                batch["doc_id"],
                list(map(len, ids)),
                _pack_ids(ids) if packed else ids,
            ]

    ids_type = "binary" if packed else "array<int>"
    texts = select_texts(docs, id_col, text_col)
    return map_batches(
        texts, encode_batches, f"doc_id long, n_tokens long, ids {ids_type}"
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or replacing the ``decoded`` column.

    The ids may be an array or packed. Null or empty inputs decode to empty bytes, as do individual
    null or unknown ids. The result is binary because a slice of ids may end mid-character.
    """
    input_df = encoded.drop("decoded")
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [*batch.columns, _decode_ids(batch[ids_col], broadcast_tokens.value)]

    return map_batches(
        input_df, decode_batches, f"{input_df.schema.toDDL()}, decoded binary"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the packed encoding with SHA-256 digests of the ids and of the decoded bytes.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task, not two.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def round_trip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        for batch in batches:
            ids = encode_texts(batch["text"].to_pylist(), local_vocab)
            packed = _pack_ids(ids)
            yield [
                batch["doc_id"],
                list(map(len, ids)),
                packed,
                _decode_ids(packed, local_vocab.tokens),
            ]

    schema = "doc_id long, n_tokens long, ids binary, decoded binary"
    return map_batches(
        select_texts(docs, "doc_id", "text"), round_trip_batches, schema
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def _pack_ids(ids: Sequence[np.ndarray]) -> pa.BinaryArray:
    return pa.array(
        [row.astype(_PACKED_ID_DTYPE).tobytes() for row in ids], pa.binary()
    )


def _decode_ids(column: pa.Array, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids, counts = _flatten_ids(column)
    unknown_id = len(tokens) - 1
    token_bytes = tokens.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), token_bytes), b""
    )


def _flatten_ids(column: pa.Array) -> tuple[np.ndarray, Sequence[int]]:
    if pa.types.is_list(column.type):
        counts = column.value_lengths().fill_null(0).to_numpy()
        return column.flatten().fill_null(-1).to_numpy(), counts
    rows = [np.frombuffer(row or b"", _PACKED_ID_DTYPE) for row in column.to_pylist()]
    return np.concatenate(rows), [len(row) for row in rows]


def encode_texts(texts: Sequence[bytes], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Return the token ids of each UTF-8 text, encoding each distinct piece only once per batch."""
    pattern = regex.compile(vocabulary.split_pattern)
    pieces = [_pretokenize(text, pattern) for text in texts]
    dict_array = pa.array(
        list(chain.from_iterable(pieces)), pa.string()
    ).dictionary_encode()
    ids_by_piece = _encode_pieces(
        dict_array.dictionary.cast(pa.binary()), vocabulary
    ).take(dict_array.indices)
    text_offsets = ids_by_piece.offsets.to_numpy()[np.cumsum([0, *map(len, pieces)])]
    ids = ids_by_piece.values.to_numpy()
    return [ids[start:end] for start, end in pairwise(text_offsets)]


def _pretokenize(data: bytes, pattern: regex.Pattern) -> list[str]:
    text = data.decode(errors="replace")
    if not _NEWER_UNICODE_PATTERN.search(
        data.translate(None, _ASCII).decode(errors="ignore")
    ):
        return pattern.findall(text, concurrent=False)
    matches = pattern.finditer(_NEWER_UNICODE_PATTERN.sub(_UNASSIGNED, text))
    return [text[match.start() : match.end()] for match in matches]


def _encode_pieces(pieces: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each piece, writing its ids at its byte offset in a flat array and then compacting."""
    piece_bytes = pieces.to_numpy(zero_copy_only=False).tolist()
    lengths = pc.binary_length(pieces).to_numpy()
    offsets = np.append(0, lengths.cumsum())
    byte_ids = np.array(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
    )
    unmerged_ids = byte_ids[np.frombuffer(b"".join(piece_bytes), np.uint8)]

    ids = np.full(len(unmerged_ids), _NO_TOKEN, np.int32)
    ids[offsets[:-1]] = [
        vocabulary.ranks.get(piece, _NO_TOKEN) for piece in piece_bytes
    ]
    needs_merge = ids[offsets[:-1]] == _NO_TOKEN
    for lower, upper in pairwise(_BUCKET_EDGES):
        rows = np.flatnonzero(needs_merge & (lengths > lower) & (lengths <= upper))
        # Pad one column on each side so that every pair has a left and a right neighbor.
        columns = np.arange(-1, lengths[rows].max(initial=0) + 1)
        valid_mask = (columns >= 0) & (columns < lengths[rows, None])
        flat_indices = (offsets[rows, None] + columns)[valid_mask]
        matrix = np.full(valid_mask.shape, _NO_TOKEN, np.int32)
        matrix[valid_mask] = unmerged_ids[flat_indices]
        ids[flat_indices] = _merge_rows(matrix, vocabulary)[valid_mask]
    for row in np.flatnonzero(needs_merge & (lengths > _BUCKET_EDGES[-1])):
        merged_ids = _merge_long_piece(piece_bytes[row], vocabulary.ranks)
        ids[offsets[row] : offsets[row] + len(merged_ids)] = merged_ids

    is_token = ids != _NO_TOKEN
    return pa.ListArray.from_arrays(
        np.append(0, is_token.cumsum())[offsets], ids[is_token]
    )


def _merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges until none remain, and return the rows padded to their original width."""
    result = np.full(ids.shape, _NO_TOKEN, np.int32)
    source_rows = np.arange(len(ids))
    ranks = vocabulary.merged(ids[:, :-1], ids[:, 1:])
    while len(ids):
        merge_pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(ids)), merge_pos]
        can_merge = min_rank != _NO_TOKEN
        if not can_merge.all():
            result[source_rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
            ids = ids[can_merge]
            ranks = ranks[can_merge]
            source_rows = source_rows[can_merge]
            merge_pos = merge_pos[can_merge]
            min_rank = min_rank[can_merge]

        prefix_mask = np.arange(ids.shape[1] - 1) < merge_pos[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(ids))
        ids[rows, merge_pos] = min_rank
        ranks[rows, merge_pos - 1] = vocabulary.merged(
            ids[rows, merge_pos - 1], min_rank
        )
        ranks[rows, merge_pos] = vocabulary.merged(min_rank, ids[rows, merge_pos + 1])
    return result


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges with a heap, avoiding quadratic time on the rare very long piece."""
    token_end = list(range(1, len(piece) + 1))
    prev_start = list(range(-1, len(piece)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := token_end[start]) < len(piece):
            if (rank := ranks.get(piece[start : token_end[middle]])) is not None:
                heapq.heappush(heap, (rank, start, middle, token_end[middle]))

    for start in range(len(piece)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_end[start] == middle and token_end[middle] == end:
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(token_end) if end]
