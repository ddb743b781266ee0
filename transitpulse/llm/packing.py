"""Pack tokenised documents into rows of equal length for training.

Documents longer than a row are split without loss. The pieces are placed by
best-fit decreasing: the longest piece first, each into the row with the least
room that still holds it. Rows are found in a segment tree over the room sizes,
so a placement costs a few steps however many rows are open. Packing works on
blocks of a bounded number of tokens, so a task's memory does not follow its
input, and at most one poorly filled row per block remains.

Packed rows are stored as binary matrices of token ids, ready to be mapped into
memory, beside an index of lengths, resets and origins.

Defined results: null and empty texts have no tokens and appear in no row;
repeated rows are packed as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm.batches import in_slices
from transitpulse.llm.warc import open_folder
from transitpulse.session import new_run_dir, table_path

ROW_TOKENS = 2048
BLOCK_TOKENS = 1 << 21
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROLL_BYTES = 256 << 20  # a matrix file is closed once it is this large
_INDEX = (
    "lengths array<int>, cumulative_lengths array<int>, position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"
)
_PACKED = f"token_ids binary, {_INDEX}"
# The tokenizer's pattern gives up on longer runs of white space, so these are cut.
_LONG_BLANK = re.compile(r"(\s{65536})")


class Rooms:
    """The sizes of room for which a row is open, as a segment tree of counts."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, size: int, change: int = 1) -> None:
        node = size + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def least(self, size: int) -> int | None:
        """The smallest open size that is ``size`` or more."""
        node = size + self.leaves
        if self.counts[node]:
            return size
        while node > 1:
            if not node & 1 and self.counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def best_fit_decreasing(sizes: Sequence[int], room: int) -> list[list[int]]:
    """Indices of ``sizes`` (each 1 to ``room``) by row."""
    rows: list[list[int]] = []
    rooms, open_rows = Rooms(room), defaultdict(list)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        left = rooms.least(sizes[i])
        if left is None:
            left = room
            rows.append([])
            row = len(rows) - 1
        else:
            rooms.add(left, -1)
            row = open_rows[left].pop()
        rows[row].append(i)
        left -= sizes[i]
        if left:
            rooms.add(left)
            open_rows[left].append(row)
    return rows


def _packed(pieces: list[tuple[int | None, int, np.ndarray]], room: int) -> pa.RecordBatch:
    """One row per packed sequence, from pieces of (document, offset in it, ids)."""
    columns: list[list] = [[] for _ in range(6)]
    for row in best_fit_decreasing([len(p[2]) for p in pieces], room):
        lengths = [len(pieces[i][2]) for i in row]
        ids = np.zeros(room, dtype="<u4")
        ids[: sum(lengths)] = np.concatenate([pieces[i][2] for i in row])
        ends = np.cumsum([0, *lengths]).tolist()
        values = (ids.tobytes(), lengths, ends, ends[:-1], [pieces[i][0] for i in row], [pieces[i][1] for i in row])
        for column, value in zip(columns, values):
            column.append(value)
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    kinds = [pa.binary(), ints, ints, ints, longs, longs]
    names = [c.split()[0] for c in _PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


@lru_cache(maxsize=1)
def _tokenizer(ranks: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def pack(docs: DataFrame, ranks: str, room: int = ROW_TOKENS) -> DataFrame:
    """Packed rows of the texts' tokens, under the byte-level vocabulary ``ranks`` (the text of a rank file).

    ``token_ids`` holds ``room`` little-endian 32-bit ids, zero after the last
    piece. ``cumulative_lengths`` starts at 0 and ends at the tokens in use,
    and positions restart at every entry of ``position_resets``. A piece starts
    at token ``doc_offsets`` of its document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                parts = [tokenizer.encode_to_numpy(part, disallowed_special=()) for part in _LONG_BLANK.split(text.as_py())]
                ids = np.concatenate(parts).astype("<u4")
                for start in range(0, len(ids), room):
                    pieces.append((doc, start, ids[start : start + room]))
                    held += len(pieces[-1][2])
                    if held >= BLOCK_TOKENS:
                        yield _packed(pieces, room)
                        pieces, held = [], 0
        if pieces:
            yield _packed(pieces, room)

    rows = docs.where("text <> ''").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, _PACKED)


def write_matrices(packed: DataFrame, folder: str, room: int = ROW_TOKENS) -> DataFrame:
    """Store packed rows under ``folder``; returns the index: ``file``, ``row`` in it, and the columns beside the ids.

    A file is a matrix of little-endian 32-bit ids with ``room`` columns and nothing else. Only files of finished
    tasks are in the index, so what a lost task left behind is never read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        out, name, rows = None, "", 0
        for batch in batches:
            if out is None or rows * room * 4 >= ROLL_BYTES:
                if out is not None:
                    out.close()
                system.create_dir(root)
                name, rows = f"{uuid.uuid4().hex}.u32", 0
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            for ids in batch["token_ids"]:
                out.write(ids.as_buffer())
            places = [pa.array([name] * batch.num_rows, pa.string()), pa.array(range(rows, rows + batch.num_rows), pa.int64())]
            rows += batch.num_rows
            yield pa.RecordBatch.from_arrays([*places, *batch.columns[1:]], ["file", "row", *batch.schema.names[1:]])
        if out is not None:
            out.close()

    packed.mapInArrow(run, f"file string, row long, {_INDEX}").write.parquet(f"{folder}/index")
    return packed.sparkSession.read.parquet(f"{folder}/index")


def read_matrices(index: DataFrame, folder: str, room: int = ROW_TOKENS) -> DataFrame:
    """The rows of the index with their ``token_ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name, source = None, None
        for batch in in_slices(batches):
            found = []
            for file, row in zip(batch["file"].to_pylist(), batch["row"].to_pylist()):
                if file != name:
                    name, source = file, system.open_input_file(f"{root}/{file}")
                found.append(source.read_at(room * 4, row * room * 4))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *batch.columns[2:]], ["token_ids", *batch.schema.names[2:]])

    return index.mapInArrow(run, _PACKED)


def packed_documents(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All stored documents in packed rows, written as matrices to the shared folder and read from there.

    The vocabulary defaults to the byte-level file in ``$TOKENIZER_DIR``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = new_run_dir(spark, "packed")
    with open(path, encoding="ascii") as file:
        packed = pack(spark.read.parquet(table_path(base_dir, "documents")), file.read())
    return read_matrices(write_matrices(packed, folder), folder)
