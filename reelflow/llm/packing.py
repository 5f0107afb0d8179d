"""Best-fit packing of documents into training sequences of several permitted lengths.

Each task packs its own documents, so nothing is shuffled.  Within a task,
documents are packed in windows of ``WINDOW_PIECES`` pieces, which bounds
memory; a window leaves at most a few bins partly empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelflow.llm.byte_pairs import rank_file, token_ids
from reelflow.session import ship_package

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Cost of a sequence beyond its length, in tokens: what starting one more sequence is worth.
SEQUENCE_COST = 64
WINDOW_PIECES = 50_000

SCHEMA = ("doc_id bigint, part int, token_start bigint, n_tokens int, "
          "bin_id bigint, bin_capacity int, bin_offset int")


def split_length(length: int, largest: int) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces of a document; only one over ``largest`` has several."""
    for start in range(0, length, largest):
        yield start, min(largest, length - start)


def _range_of(length: int) -> tuple[int, int]:
    """The range of lengths that ``length`` is counted in; each is at most an eighth wide."""
    shift = max(0, length.bit_length() - 4)
    return shift, length >> shift


def _filled(room: int, waiting: Iterable[list[int]]) -> int:
    """Tokens that the largest waiting pieces would put into ``room``.

    ``waiting`` has the number of pieces and their tokens for each range of lengths, largest first.
    """
    taken = 0
    for count, tokens in waiting:
        if count and tokens <= (room - taken) * count:
            taken += min(count, (room - taken) * count // tokens) * tokens // count
        if taken == room:
            break
    return taken


def pack(lengths: Sequence[int], capacities: Iterable[int] = CAPACITIES,
         sequence_cost: int = SEQUENCE_COST) -> tuple[list[tuple[int, int]], list[int]]:
    """Bin and offset of each piece, and each bin's final capacity.

    Pieces go in descending length to the open bin with the least room that
    still holds them.  If none does, the permitted size opens that costs least
    per token, counting what the waiting pieces would put beside this one.  In
    the end each bin shrinks to the smallest permitted size for its contents.
    """
    sizes = sorted(set(capacities))
    places: list[tuple[int, int]] = [(-1, 0)] * len(lengths)
    room_of: list[int] = []
    size_of: list[int] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has exactly r tokens of room
    waiting: dict[tuple[int, int], list[int]] = {}
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    for i in order:
        counted = waiting.setdefault(_range_of(lengths[i]), [0, 0])
        counted[0] += 1
        counted[1] += lengths[i]
    for i in order:
        length = lengths[i]
        counted = waiting[_range_of(length)]
        counted[0] -= 1
        counted[1] -= length
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bins = with_room[room]
            chosen = bins.pop()
            if not bins:
                rooms ^= 1 << room
        else:
            def cost(size: int, length: int = length) -> tuple[float, int]:
                held = length + _filled(size - length, waiting.values())
                return (size + sequence_cost) / held, size

            room = min((s for s in sizes if s >= length), key=cost)
            chosen = len(room_of)
            room_of.append(room)
            size_of.append(room)
        places[i] = (chosen, size_of[chosen] - room)
        room_of[chosen] = room = room - length
        if room:
            with_room.setdefault(room, []).append(chosen)
            rooms |= 1 << room
    return places, [next(s for s in sizes if s >= size - room) for size, room in zip(size_of, room_of)]


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, sequence_cost: int = SEQUENCE_COST,
                   ranks: str | None = None) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``text``) to a place in a packed sequence.

    Returns a row per piece of a document: tokens ``token_start`` to
    ``token_start + n_tokens`` stand at ``bin_offset`` of sequence ``bin_id``,
    which has ``bin_capacity`` tokens.  Documents longer than the largest
    capacity are split without loss.  A null or empty text has no tokens and
    gives no row.  Repeated rows are packed each; a null ``doc_id`` stays null.
    Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    path, largest = rank_file(ranks), max(capacities)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin = TaskContext.get().partitionId() << 33
        pieces: list[tuple[int | None, int, int, int]] = []

        def flush() -> pa.RecordBatch:
            nonlocal next_bin
            places, final = pack([p[3] for p in pieces], capacities, sequence_cost)
            ids, parts, starts, lengths = zip(*pieces)
            bins = [b for b, _ in places]
            packed = pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int32()), pa.array([next_bin + b for b in bins], pa.int64()),
                pa.array([final[b] for b in bins], pa.int32()), pa.array([at for _, at in places], pa.int32()),
            ], names=["doc_id", "part", "token_start", "n_tokens", "bin_id", "bin_capacity", "bin_offset"])
            next_bin += len(final)
            pieces.clear()
            return packed

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                length = len(token_ids(path, text.as_py()))
                pieces += [(doc_id, part, start, n) for part, (start, n) in enumerate(split_length(length, largest))]
                if len(pieces) >= WINDOW_PIECES:
                    yield flush()
        if pieces:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(pack_task, SCHEMA)
