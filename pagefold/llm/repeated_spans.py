"""Repeated passages by a word de Bruijn graph.

Every run of ``words`` words is an edge of the graph, from its first words to
its last. An edge that several documents have belongs to the one with the
smallest id; elsewhere it repeats. Joined back to their documents, repeated
edges that follow one another are compacted into paths: the repeated passages,
with their place in the document.

Edges travel as sorted arrays of hashes, one row for each slice of the corpus
and range of hashes, and each slice sends an edge once. So the passage that
most documents share costs no more than one entry for each slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.llm.text import slices, split_words, windows
from pagefold.session import ship_package

#: Text whose edges one range of hashes holds, on average.
RANGE_BYTES = 16 << 20


def _packed(values: np.ndarray) -> bytes:
    """64-bit values byte by byte: first all highest bytes, and so on, which compresses well."""
    return np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").reshape(-1).astype(np.uint64)


def _later(edges: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by edge and document; also which start an edge, and which have a smaller document before them."""
    order = np.lexsort((docs, edges))
    edges, docs = edges[order], docs[order]
    new = np.ones(len(edges), dtype=bool)
    new[1:] = edges[1:] != edges[:-1]
    smallest = docs[np.flatnonzero(new)][np.cumsum(new) - 1] if len(docs) else docs
    return np.vstack([edges, docs.view(np.uint64)]), new, docs > smallest


def repeated_edges(docs: DataFrame, words: int) -> DataFrame:
    """``(doc, edge)``: hashes of the edges that a document with a smaller id has too."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = -(-size // RANGE_BYTES) or 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = windows(split_words(part.column("text")), words)
                ids = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), np.diff(first))
                (edges, owners), new, later = _later(hashes, ids)
                rows = []
                own, of_own = edges[new], owners[new]
                within = (((own >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(within, prepend=-1, append=-1)) if len(own) else []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    rows.append((int(within[a]), False, _packed(own[a:b]), _packed(of_own[a:b])))
                if later.any():
                    spread = ranges + int(edges[0] % np.uint64(ranges))
                    rows.append((spread, True, _packed(edges[later]), _packed(owners[later])))
                columns = zip(*rows, strict=True) if rows else ((), (), (), ())
                types = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["range", "decided", "edges", "docs"],
                )

    def compare(group: pa.Table) -> pa.Table:
        edges = np.concatenate([_unpacked(x) for x in group.column("edges")])
        owners = np.concatenate([_unpacked(x) for x in group.column("docs")]).view(np.int64)
        if not group.column("decided")[0].as_py():
            (edges, owners), _, later = _later(edges, owners)
            edges, owners = edges[later], owners.view(np.int64)[later]
        return pa.table({"doc": owners, "edge": edges.view(np.int64)})

    sent = (
        docs.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .mapInArrow(send, "range int, decided boolean, edges binary, docs binary")
    )
    return sent.groupBy("range").applyInArrow(compare, "doc bigint, edge bigint")


def remove_repeated_spans(docs: DataFrame, words: int = 13) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, spans, kept)`` for every document.

    Removed is each word inside a run of ``words`` words that also stands in a
    document with a smaller id, whatever is removed there. ``spans`` are the
    repeated passages, as first word and number of words; ``kept`` is the rest,
    joined by single spaces.

    NULL, empty and short texts lose nothing, nor do documents with a NULL id,
    which others are not compared with either. Rows with one id are not
    repetitions of each other. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = split_words(part.column("text"))
                hashes, first = windows(found, words)
                rows = []
                for d, repeated in enumerate(part.column("edges")):
                    text = found.data[found.start[found.first[d]] : found.end[found.first[d + 1] - 1]] if found.counts[d] else b""
                    own, spans = bytes(text).split(), []
                    n_words, kept = len(own), own
                    if repeated.is_valid and len(repeated):
                        edges = repeated.values.to_numpy().view(np.uint64)
                        at = np.flatnonzero(np.isin(hashes[first[d] : first[d + 1]], edges))
                        starts = at[np.concatenate([[True], np.diff(at) > words])]
                        ends = at[np.concatenate([np.diff(at) > words, [True]])] + words
                        spans = [{"start": int(a), "length": int(b - a)} for a, b in zip(starts, ends, strict=True)]
                        kept = [w for a, b in zip([0, *ends], [*starts, n_words], strict=True) for w in own[a:b]]
                    rest = b" ".join(kept)
                    rows.append((n_words, n_words - len(kept), hashlib.sha256(rest).hexdigest(), spans, rest.decode()))
                n, removed, digest, spans, kept = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(n, pa.int64()),
                        pa.array(removed, pa.int64()),
                        pa.array(digest, pa.string()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                        pa.array(kept, pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256", "spans", "kept"],
                )

    repeated = repeated_edges(docs, words).groupBy("doc").agg(F.collect_list("edge").alias("edges"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return (
        texts.join(repeated, F.col("doc_id") == F.col("doc"), "left")
        .select("doc_id", "text", "edges")
        .mapInArrow(
            cut,
            "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, "
            "spans array<struct<start: int, length: int>>, kept string",
        )
    )
