"""Pack documents into training sequences with a fixed source mixture.

Each source has a token queue, and the queues are scheduled by deficit round-robin (Shreedhar and
Varghese, 1996). In each round a queue receives its share of one window as credit, emits as many
whole token packets as that credit covers, and carries the deficit over to the next round. The
output stream is split into windows, so only the last window can be partial.

A queue's deficit after any number of rounds can be computed with a modulo. Given the queue offsets
of its tokens, each task can therefore recover the deficits independently and produce the same
layout as a sequential pass over the corpus. The tokens themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    map_from_entries,
    rpad,
    struct,
    when,
)

from mapwright.llm.batches import (
    expand_counts,
    sizes_to_offsets,
    get_value_sizes,
    slice_by_size,
    to_binary,
    to_bytes,
)
from mapwright.llm.rows import named
from mapwright.llm.token_ids import BatchTokenizer
from mapwright.operators.skew import lookup_join
from mapwright.session import checkpoint

SEQUENCE_LENGTH = 2048
# Credit uses fixed-point arithmetic at this scale, so all tasks compute identical values.
CREDIT_PER_TOKEN = 2**16
# Larger text batches have a higher share of duplicate words, which are encoded only once.
TEXT_BATCH_BYTES = 8 * 2**20
TOKEN_BATCH_BYTES = 2 * 2**20
# Broadcast threshold for the queue offsets table, which has one small row per input partition.
OFFSETS_BROADCAST_BYTES = 256 * 2**20


@dataclass(frozen=True, eq=False)
class DeficitRoundRobin:
    """Deficit round-robin schedule for queues with known ``lengths`` and per-round ``quanta``."""

    lengths: np.ndarray
    quanta: np.ndarray
    packet: int

    @classmethod
    def sharing(
        cls, window: int, lengths: Sequence[int], weights: Sequence[float], packet: int
    ) -> DeficitRoundRobin:
        """Build a schedule that splits one window of credit per round according to ``weights``."""
        shares = np.array(weights, float) * (np.array(lengths) > 0)
        credit = window * CREDIT_PER_TOKEN * shares / (shares.sum() or 1)
        return cls(
            np.array(lengths), np.maximum(np.rint(credit), 1).astype(np.int64), packet
        )

    def round_of(self, queues: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Return the 1-based round in which the packet containing each position is emitted."""
        required_credit = (
            (positions // self.packet + 1) * self.packet * CREDIT_PER_TOKEN
        )
        return -(-required_credit // self.quanta[queues])

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens a queue has emitted after the given number of rounds."""
        credit = (
            np.minimum(rounds, self.round_of(queue, self.lengths[queue]))
            * self.quanta[queue]
        )
        deficit = credit % (self.packet * CREDIT_PER_TOKEN)
        return np.minimum((credit - deficit) // CREDIT_PER_TOKEN, self.lengths[queue])

    def place_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map queue positions to offsets in the interleaved output stream."""
        rounds = self.round_of(queues, positions)
        stream_offsets = positions.copy()
        for other in np.flatnonzero(self.lengths):
            # Queues with a higher index have not been served yet in the current round.
            stream_offsets += (queues != other) * self.sent(
                other, rounds - (other > queues)
            )
        return stream_offsets


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    mixture: Mapping[str | None, float] | None = None,
    window: int = SEQUENCE_LENGTH,
    packet: int = 8,
    max_queues: int = 64,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence of ``window`` tokens.

    Each document is encoded as its token IDs followed by ``end_id``. Each output row is a piece,
    with the document's key, ``source`` and ``doc_tokens``, its ``start`` and ``length`` within the
    document, its ``sequence_id`` and ``offset`` within that sequence, and its ``ids`` as
    little-endian unsigned 32-bit integers.

    ``mixture`` maps sources to weights. Unlisted and null sources share a default queue, whose
    weight is ``mixture[None]`` if present and the minimum weight otherwise. When a queue is
    exhausted, the rest keep their relative proportions. Without a mixture, each window follows the
    corpus distribution, with separate queues for the ``max_queues`` most frequent sources.
    ``packet`` is the minimum number of tokens a source emits at a time.

    Queues preserve input order regardless of partitioning. A null or empty text yields only
    ``end_id``, long documents span multiple sequences, and duplicate rows are packed separately.
    Other columns are ignored. Empty input produces empty output.
    """
    if min(window, packet) < 1 or not all(
        weight > 0 for weight in (mixture or {}).values()
    ):
        raise ValueError("The window, the packet and all weights must be positive.")
    df = documents.select(
        named(key).alias("key"),
        named(source).cast("string").alias("source"),
        named(text).alias("text"),
    )
    sources = sorted(set(mixture or _get_top_sources(df, max_queues)) - {None})
    tokenizer = BatchTokenizer(tokenizer_file)
    id_type = np.min_scalar_type(max(tokenizer.size - 1, end_id))
    key_type = df.schema["key"].dataType.simpleString()

    # Queue 0 is the default for sources without a dedicated queue.
    queue_index = array_position(lit(sources).cast("array<string>"), col("source"))
    queued_df = checkpoint(
        df.withColumn("queue", coalesce(queue_index, lit(0))).mapInArrow(
            partial(
                _tokenize_and_enqueue, tokenizer, end_id, id_type, len(sources) + 1
            ),
            f"key {key_type}, source string, queue long, block int, "
            "position long, doc_tokens long, ids binary",
        )
    )
    lengths, offsets_df = _compute_queue_offsets(queued_df, len(sources) + 1)
    weights = lengths
    if mixture:
        weights = [
            mixture.get(None, min(mixture.values())),
            *(mixture[name] for name in sources),
        ]

    joined = lookup_join(
        queued_df, offsets_df, ["block"], broadcast_bytes=OFFSETS_BROADCAST_BYTES
    )
    joined = joined.withColumn(
        "position", col("position") + col("starts")[col("queue")]
    )
    pieces = joined.drop("block", "starts").mapInArrow(
        partial(
            _split_into_pieces,
            DeficitRoundRobin.sharing(window, lengths, weights, packet),
            window,
            id_type,
        ),
        f"key {key_type}, source string, doc_tokens long, start long, length long, "
        "sequence_id long, offset long, ids binary",
    )
    return pieces.withColumnRenamed("key", key)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into ``ids``; ``tokens`` is the unpadded count.

    Short sequences are padded to ``window`` unless their length is a power of two. ``offsets`` holds
    the start of each piece, for building an attention mask that isolates the pieces.
    """
    parts = array_sort(collect_list(struct("offset", "ids")))
    token_count = col("tokens")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            token_count,
            col("parts.offset").alias("offsets"),
            when(bit_count(token_count) == 1, ids).otherwise(padded).alias("ids"),
        )
    )


def _get_top_sources(df: DataFrame, limit: int) -> list[str]:
    counts = df.filter(col("source").isNotNull()).groupBy("source").count()
    return [
        row.source
        for row in counts.orderBy(desc("count"), "source").limit(limit).collect()
    ]


def _tokenize_and_enqueue(
    tokenizer: BatchTokenizer,
    end_id: int,
    id_type: np.dtype,
    queue_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition (``block``) and record each document's local position in its queue."""
    partition_id = TaskContext.get().partitionId()
    queue_lengths = np.zeros(queue_count, np.int64)
    for batch in batches:
        for row_slice in slice_by_size(
            get_value_sizes(batch["text"]), TEXT_BATCH_BYTES
        ):
            rows = batch[row_slice]
            ids, offsets = tokenizer.encode(rows["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            queues = rows["queue"].to_numpy()
            positions = np.empty_like(sizes)
            for queue in np.unique(queues):
                bounds = queue_lengths[queue] + sizes_to_offsets(sizes[queues == queue])
                positions[queues == queue], queue_lengths[queue] = (
                    bounds[:-1],
                    bounds[-1],
                )
            yield pa.record_batch(
                {name: rows[name] for name in ("key", "source", "queue")}
                | {
                    "block": np.full(len(sizes), partition_id, np.int32),
                    "position": positions,
                }
                | {"doc_tokens": sizes, "ids": to_binary(ids, sizes_to_offsets(sizes))}
            )


def _compute_queue_offsets(
    queued_df: DataFrame, queue_count: int
) -> tuple[list[int], DataFrame]:
    """Return the queue lengths and, per ``block``, a ``starts`` map from queue to start offset."""
    token_sum = F.sum("doc_tokens")
    sizes_df = checkpoint(
        queued_df.groupBy("block", "queue").agg(token_sum.alias("doc_tokens"))
    )
    lengths = dict(sizes_df.groupBy("queue").agg(token_sum).collect())
    start = token_sum.over(Window.partitionBy("queue").orderBy("block")) - col(
        "doc_tokens"
    )
    offsets_df = (
        sizes_df.select("block", struct("queue", start).alias("entry"))
        .groupBy("block")
        .agg(map_from_entries(collect_list("entry")).alias("starts"))
    )
    return [lengths.get(queue, 0) for queue in range(queue_count)], offsets_df


def _split_into_pieces(
    schedule: DeficitRoundRobin,
    window: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            get_value_sizes(batch["ids"]), TOKEN_BATCH_BYTES
        ):
            rows = batch[row_slice]
            queues, positions, sizes = (
                rows[name].to_numpy() for name in ("queue", "position", "doc_tokens")
            )
            doc_idx, starts, stream_offsets = _find_contiguous_runs(
                schedule, queues, positions, sizes
            )
            doc_offsets = sizes_to_offsets(sizes)
            lengths = np.diff(doc_offsets[doc_idx] + starts, append=doc_offsets[-1])

            # Split runs further at window boundaries.
            run_idx, window_idx = expand_counts(
                (stream_offsets + lengths - 1) // window - stream_offsets // window + 1
            )
            shift = np.maximum(
                window_idx * window - stream_offsets[run_idx] % window, 0
            )
            doc_idx, starts, stream_offsets = (
                doc_idx[run_idx],
                starts[run_idx] + shift,
                stream_offsets[run_idx] + shift,
            )
            bounds = np.append(doc_offsets[doc_idx] + starts, doc_offsets[-1])
            ids = to_bytes(rows["ids"])[0].view(id_type).astype("<u4")
            yield pa.record_batch(
                {
                    name: rows[name].take(doc_idx)
                    for name in ("key", "source", "doc_tokens")
                }
                | {"start": starts, "length": np.diff(bounds)}
                | {
                    "sequence_id": stream_offsets // window,
                    "offset": stream_offsets % window,
                }
                | {"ids": to_binary(ids, bounds)}
            )


def _find_contiguous_runs(
    schedule: DeficitRoundRobin,
    queues: np.ndarray,
    positions: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and stream offset of each uninterrupted token run."""
    packet = schedule.packet
    doc_idx, packet_idx = expand_counts(
        (positions + sizes - 1) // packet - positions // packet + 1
    )
    starts = np.maximum(packet_idx * packet - (positions % packet)[doc_idx], 0)
    rounds = schedule.round_of(queues[doc_idx], positions[doc_idx] + starts)
    is_round_start = (starts == 0) | (np.diff(rounds, prepend=0) != 0)
    doc_idx = doc_idx[is_round_start]
    starts = starts[is_round_start]
    stream_offsets = schedule.place_of(queues[doc_idx], positions[doc_idx] + starts)
    is_run_start = (starts == 0) | (np.diff(stream_offsets - starts, prepend=0) != 0)
    return doc_idx[is_run_start], starts[is_run_start], stream_offsets[is_run_start]
