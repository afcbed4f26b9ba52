"""Pack documents into token sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared lengths). Pieces are placed longest first, each into the open
sequence that has room in all three and whose remaining room, as a vector of
shares of the capacities, is then smallest (or lies best along the piece).
Groups of some ten thousand pieces are packed by separate tasks; each wastes
about one sequence.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlour.llm import subwords

PIECES_PER_GROUP = 16_000
PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, tokens: int = 4096, end_id: int = 1,
                 text: str = "text", doc_id: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Cut every document's ids (and the end id) into pieces of ``tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (over
    little-endian unsigned 32-bit ids) and, if asked for, ``ids``. A null or
    empty text is one piece that holds only the end id.
    """
    vocabulary = subwords.share(docs.sparkSession, tokenizer)
    end, width = subwords.pack_ids([end_id]), 4 * tokens

    def cut(batches):
        encoder = subwords.load(vocabulary.value)
        for batch in batches:
            out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
            for number, body in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.ids(body) + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    for name, value in zip(out, (number, k, at // 4, len(part) // 4,
                                                 zlib.crc32(part))):
                        out[name].append(value)
                    if with_ids:
                        out["ids"].append(np.frombuffer(part, "<u4").astype("i4"))
            if not with_ids:
                del out["ids"]
            types = {"piece": pa.int32(), "ids": pa.list_(pa.int32())}
            yield pa.RecordBatch.from_pydict(
                {k: pa.array(v, types.get(k, pa.int64())) for k, v in out.items()})

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return own.mapInArrow(cut, PIECE + (", ids array<int>" if with_ids else ""))


def best_fit(lengths: np.ndarray, capacity: np.ndarray, by: str = "norm"
             ) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``lengths`` must not increase.

    ``capacity`` holds tokens, documents and attention cost; a piece that
    alone is above one of them still gets a sequence of its own.
    """
    sequence, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    room = np.zeros((3, len(lengths)))  # shares of the capacities left, by open sequence
    name = np.zeros(len(lengths), "i8")
    used = np.zeros(len(lengths), "i8")
    is_open = made = 0
    smallest = lengths[-1] / capacity[0] if len(lengths) else 0
    for i, n in enumerate(lengths):
        need = np.array([n, 1.0, float(n) * n]) / capacity
        left = room[:, :is_open] - need[:, None]
        fits = (left > -1e-12).all(axis=0)
        if fits.any():
            cost = (left * left).sum(axis=0) if by == "norm" \
                else -(need[:, None] * room[:, :is_open]).sum(axis=0)
            at = int(np.where(fits, cost, np.inf).argmin())
            room[:, at] = left[:, at]
        else:
            at, is_open = is_open, is_open + 1
            room[:, at], name[at], used[at] = 1.0 - need, made, 0
            made += 1
        sequence[i], offset[i] = name[at], used[at]
        used[at] += n
        if room[0, at] < smallest - 1e-12 or room[1, at] * capacity[1] < 1 - 1e-9:
            # Nothing fits any more: the last open sequence takes its slot.
            is_open -= 1
            room[:, at], name[at], used[at] = room[:, is_open], name[is_open], used[is_open]
    return sequence, offset


def pack(pieces: DataFrame, groups: int, tokens: int = 4096, documents: int | None = None,
         attention: float | None = None, by: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``token_pieces`` (without ids).

    ``documents`` and ``attention`` cap the pieces and the sum of squared
    lengths of a sequence; unset, they are what ``tokens`` allows anyway.
    """
    capacity = np.array([tokens, documents or tokens, attention or float(tokens) ** 2], "f8")

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"],
                                ascending=[False, True, True, True], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, by)
        first = int(rows["part"].iloc[0]) << 40
        return rows.drop(columns="part").assign(sequence_id=first + sequence, offset=offset)

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part") \
        .applyInPandas(place, PIECE + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = 4096, end_id: int = 1,
                   text: str = "text", doc_id: str = "doc_id", documents: int | None = None,
                   attention: float | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``tokens`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Only documents longer than a
    sequence are cut. Null and empty texts take one token (the end id);
    repeated rows are packed each; null ids are kept. An empty table gives an
    empty result; other columns are ignored.
    """
    groups = max(1, round(docs.count() / PIECES_PER_GROUP))
    pieces = token_pieces(docs, tokenizer, tokens, end_id, text, doc_id)
    return pack(pieces, groups, tokens, documents, attention)
