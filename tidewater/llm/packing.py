"""Pack tokenized documents into as few training sequences of one length as can be.

Pieces are dealt into groups of bounded size, and each group is packed by best-fit decreasing.
Dual feasible functions give a number of sequences that no packing of the group can go below. A
group that reaches it is settled but for its emptiest sequence; one that does not keeps only its
full sequences. What is left of all groups is exchanged, dealt anew and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tidewater.llm.batches import map_batches
from tidewater.llm.byte_level import ByteLevelTokenizer
from tidewater.llm.words import text_slices

SEQUENCE_TOKENS = 1024
#: Pieces that one task packs together, about.
GROUP_PIECES = 10_000
#: Times that pieces are exchanged at most; the last packing stands as it is.
ROUNDS = 6
#: Dual feasible functions tried per threshold.
_STEPS = np.arange(1, 17)


def _each(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every run."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _piece_rows(definition, length: int, end_id: int, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last = ByteLevelTokenizer(definition.value), np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for row, end, _, _ in text_slices(batch.column(1)):
                texts = batch.column(1).slice(row, end - row).to_pylist()
                found = [tokenizer.ids(t) if t else last[:0] for t in texts]
                sizes = np.array([len(i) + 1 for i in found], dtype=np.int64)
                ids = np.concatenate([part for i in found for part in (i, last)])
                pieces = -(-sizes // length)
                document = np.repeat(np.arange(len(sizes)), pieces)
                number = _each(np.zeros(len(sizes), dtype=np.int64), pieces)
                short = (sizes - (pieces - 1) * length)[document]  # tokens of the first piece
                start = np.where(number > 0, short + (number - 1) * length, 0)
                bounds = np.append((np.cumsum(sizes) - sizes)[document] + start, len(ids))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row + document)),
                        pa.array(number.astype(np.int32)),
                        pa.array(start),
                        pa.array(np.diff(bounds)),
                        pa.array(sums, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                    ],
                    names=names,
                )

    return rows


def token_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The tokens of every document, `end_id` last, cut where they are more than `length`.

    Per piece: the document's id, `piece` (from 0), `start` (the document's tokens before it), `length`,
    `ids_crc32` (of its ids as little-endian 32-bit numbers) and `ids`. All pieces but the first have full
    length. Null and empty texts have one piece of `end_id` alone. Rows that share an id, or have
    none, are documents of their own. Other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["document", "piece", "start", "length", "ids_crc32", "ids"]
    kinds = [docs.schema[id_column].dataType, IntegerType(), LongType(), LongType(), LongType(), ArrayType(IntegerType())]
    schema = StructType([StructField(n, k) for n, k in zip(names, kinds, strict=True)])
    found = docs.select(F.col(id_column).alias("document"), F.col(text_column).alias("text"))
    return found.transform(map_batches, _piece_rows(definition, length, end_id, names), schema).toDF(id_column, *names[1:])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each piece, its place there, and the room left in each sequence.

    Longest first, every piece goes where it leaves the least room. A piece over `capacity` is alone.
    """
    chosen, offset = np.zeros((2, len(lengths)), dtype=np.int64)
    rooms, with_room, open_rooms = [], [[] for _ in range(capacity + 1)], 0  # a bit for each room that some sequence has
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                open_rooms ^= 1 << room
        else:
            room, sequence = max(capacity, size), len(rooms)
            rooms.append(room)
        chosen[i], offset[i], rooms[sequence] = sequence, max(capacity, size) - room, room - size
        with_room[room - size].append(sequence)
        open_rooms |= 1 << (room - size)
    return chosen, offset, np.array(rooms, dtype=np.int64)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs at least.

    A dual feasible function changes lengths so that what fits into one sequence still does; so the sum of
    changed lengths is a bound as well. Here pieces under a threshold count nothing, those that leave
    less than it count as full, and the others are rounded in steps of a fraction of the capacity.
    """
    sizes, counts = np.unique(np.minimum(lengths, capacity), return_counts=True)
    best = -(-int(sizes @ counts) // capacity)
    steps = _STEPS[:, None]
    for threshold in np.append(0, sizes[(sizes > 0) & (2 * sizes <= capacity)]):
        changed = np.where(sizes < threshold, 0, np.where(sizes > capacity - threshold, capacity, sizes))
        scaled = (steps + 1) * changed
        rounded = np.where(scaled % capacity == 0, changed * steps, scaled // capacity * capacity)
        best = max(best, int((-(-(rounded @ counts) // (capacity * _STEPS))).max()))
    return best


def _pack_group(capacity: int, number: int, last: bool):
    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequence, offset, rooms = best_fit_decreasing(lengths, capacity)
        needed = -(-int(lengths.sum()) // capacity)
        if last or len(rooms) == needed or len(rooms) == least_sequences(lengths, capacity):
            settled = np.ones(len(rooms), dtype=bool)
            settled[np.argmax(rooms)] = last or rooms.max() == 0
        else:
            settled = rooms == 0
        first = number << 56 | int(group["group"][0].as_py()) << 24
        return pa.table({"row": group["row"], "length": lengths, "sequence_id": first + sequence, "offset": offset, "settled": settled[sequence]})

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """`pieces` with `sequence_id` and `offset` (replacing columns of these names), by their column `length`.

    Pieces of a sequence follow each other without gaps from offset 0. A null length counts as 0;
    a piece longer than `capacity` has a sequence of its own. Repeated rows are packed each.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = [f"c{i}" for i in range(len(pieces.columns))]
    rows = pieces.toDF(*names).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    size = F.greatest(F.coalesce(F.col(names[pieces.columns.index("length")]), F.lit(0)), F.lit(0)).cast("bigint")
    left, settled, number = rows.select("row", size.alias("length")), [], 0
    while count := left.count():
        groups = -(-count // group_pieces)
        last = groups == 1 or number == ROUNDS
        packed = (
            left.withColumn("group", F.pmod(F.xxhash64(F.lit(number), "row"), F.lit(groups)))
            .groupBy("group")
            .applyInArrow(_pack_group(capacity, number, last), "row bigint, length bigint, sequence_id bigint, offset bigint, settled boolean")
            .checkpoint()
        )
        settled.append(packed.where("settled").select("row", "sequence_id", "offset"))
        left, number = packed.where("not settled").select("row", "length"), number + 1
    places = settled[0] if settled else left.selectExpr("row", "0L as sequence_id", "0L as offset")
    for more in settled[1:]:
        places = places.union(more)
    return rows.join(places, "row").select(*names, "sequence_id", "offset").toDF(*pieces.columns, "sequence_id", "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: `sequence_id`, and `ids` of its pieces in their order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.flatten("parts.ids").alias("ids"))
