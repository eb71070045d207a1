"""Remove passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Its anchor is the phrase of fewer words with the
least hash in it, so equal windows have equal anchors, and neighbouring windows mostly share one.
Every task counts its anchors in a count-min sketch; the merged sketch never underestimates a count,
so windows whose anchor it puts at one are certainly unique and are dropped at once. A second pass
compares the others exactly. They travel in runs that share an anchor, which takes little more than
a hash per window: even where the corpus outgrows the sketch, whose size is fixed, or repeats
throughout, the second pass moves less than twice the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

WINDOW = 35
# Words of an anchor.
PHRASE = 10
# Two rows of 2^28 counters, of which one bit each is broadcast: 64 MB in all.
SKETCH_ROWS, ROW_BITS, SLICE_BITS = 2, 28, 22
MULTIPLIER = 0x9E3779B97F4A7C15
# Windows that one task of the second pass holds in memory.
TASK_WINDOWS = 2_000_000
# Windows of anchors found this often travel one by one, so that no task gets all of a common phrase.
# In a crowded sketch, where anchors share counters, four times the average counter is added.
FREQUENT = 1000
# Texts whose windows are computed together.
TEXTS = 64


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit polynomial hash of each run of ``length`` word hashes, by joining ever longer runs."""
    n = len(words) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    run, size, done, total = words, 1, 0, np.zeros(n, np.uint64)
    while done < length:
        if length & size:
            total = total * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + run[done:done + n]
            done += size
        if done < length:
            run = run[:-size] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + run[size:]
            size *= 2
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ total >> np.uint64(32)


def least_places(hashes: np.ndarray, span: int) -> np.ndarray:
    """Of each ``span`` consecutive hashes, the place of the least; of equal ones, the first."""
    places, done = np.arange(len(hashes)), 1
    while done < span:
        step = min(done, span - done)
        left, right = places[:-step], places[step:]
        places = np.where(hashes[right] < hashes[left], right, left)
        done += step
    return places


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any column; the first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return changed


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For some texts at a time, by window: text's row, start in the text, hash, anchor's hash, anchor's place."""
    phrase = min(PHRASE, window)
    for begin in range(0, batch.num_rows, TEXTS):
        texts = [text.as_py().encode().split() for text in batch.column("text").slice(begin, TEXTS)]
        sizes = np.array([len(words) for words in texts])
        words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(texts)), np.uint64, sizes.sum())
        rows = np.repeat(np.arange(len(texts)), sizes)
        hashes, phrases = run_hashes(words, window), run_hashes(words, phrase)
        within = np.flatnonzero(rows[:len(hashes)] == rows[len(words) - len(hashes):])
        places = least_places(phrases, window - phrase + 1)[within]
        rows = rows[within]
        yield begin + rows, within - (np.cumsum(sizes) - sizes)[rows], hashes[within], phrases[places], places


def _cells(hashes: np.ndarray, row: int) -> np.ndarray:
    """Each hash's counter in a row of the sketch."""
    return (hashes >> np.uint64(32 * row) & np.uint64((1 << ROW_BITS) - 1)).astype(np.uint32)


def repeat_sketch(texts: DataFrame, window: int = WINDOW) -> list[tuple[np.ndarray, np.ndarray]]:
    """By row of the merged sketch: a bit for each counter, whether it reached two, and the counters of frequent anchors."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = np.concatenate([np.zeros(0, np.uint64), *(a[_changes(p)] for *_, a, p in _windows(batch, window))])
            names, parts = [], []
            for row in range(SKETCH_ROWS):
                cells = np.sort(_cells(anchors, row))
                edges = np.searchsorted(cells, np.arange(0, (1 << ROW_BITS) + 1, 1 << 16))
                low = cells.astype("<u2")
                for s in range(1 << ROW_BITS - SLICE_BITS):
                    own = edges[s << SLICE_BITS - 16:(s + 1 << SLICE_BITS - 16) + 1]
                    if own[-1] > own[0]:
                        names.append(row << ROW_BITS - SLICE_BITS | s)
                        parts.append(np.diff(own).astype("<u4").tobytes() + low[own[0]:own[-1]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(parts, pa.binary())], names=["slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        blocks = 1 << SLICE_BITS - 16
        for batch in batches:
            for name, data in zip(batch.column("slice").to_pylist(), batch.column("cells")):
                data = data.as_py()
                sizes = np.frombuffer(data, "<u4", blocks)
                cells = np.frombuffer(data, "<u2", offset=4 * blocks) + (np.repeat(np.arange(blocks), sizes) << 16)
                counts = counters.setdefault(name, np.zeros(1 << SLICE_BITS, np.uint16))
                head = np.flatnonzero(_changes(cells))
                counts[cells[head]] = np.minimum(counts[cells[head]] + np.diff(np.r_[head, len(cells)]), 65535)
        bits = [np.packbits(c > 1).tobytes() for c in counters.values()]
        frequent = [np.flatnonzero(c >= FREQUENT + 4 * c.mean()).astype("<u4").tobytes() for c in counters.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(counters), pa.int32()), pa.array(bits, pa.binary()), pa.array(frequent, pa.binary())],
                                         names=["slice", "bits", "frequent"])

    slices = SKETCH_ROWS << ROW_BITS - SLICE_BITS
    merged = (texts.select("text").mapInArrow(count, "slice int, cells binary").repartition(slices // 4, "slice")
              .mapInArrow(merge, "slice int, bits binary, frequent binary"))
    sketch = np.zeros((slices, 1 << SLICE_BITS - 3), np.uint8)
    frequent = [[np.zeros(0, np.uint32)] for _ in range(SKETCH_ROWS)]
    for r in merged.toLocalIterator():
        sketch[r["slice"]] = np.frombuffer(r["bits"], np.uint8)
        row, s = divmod(r["slice"], slices // SKETCH_ROWS)
        frequent[row].append(np.frombuffer(r["frequent"], "<u4") + np.uint32(s << SLICE_BITS))
    return list(zip(sketch.reshape(SKETCH_ROWS, -1), map(np.concatenate, frequent)))


def _maybe_repeated(hashes: np.ndarray, sketch: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Whether the least of an anchor's counters is two or more."""
    out = np.ones(len(hashes), bool)
    for row, (bits, _) in enumerate(sketch):
        cells = _cells(hashes, row)
        out &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return out


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return (key, start, n): runs of ``n`` windows of the text ``key`` that all occur again somewhere.

    ``texts`` has (key long, text). Windows are told apart by 64-bit hashes.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketch = texts.sparkSession.sparkContext.broadcast(repeat_sketch(texts, window))
    found = "key long, start int, n int"

    def table(keys, starts, ns, **more) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()), "start": pa.array(starts, pa.int32()), "n": pa.array(ns, pa.int32()), **more})

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of windows that may repeat, with their hashes (n = 0). Of windows that repeat within the
        batch only one speaks for all (n = -1), so no window comes more than once per batch; where they
        lie is final (n > 0, no hashes). ``meet`` brings equal windows together."""
        for batch in batches:
            held = [[np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64)]]
            for columns in _windows(batch, window):
                kept = _maybe_repeated(columns[3], sketch.value)
                held.append([c[kept] for c in columns])
            rows, starts, hashes, anchors, places = map(np.concatenate, zip(*held))
            keys = batch.column("key").to_numpy()[rows]
            _, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            again = counts[inverse] > 1

            sent = np.sort(first)
            frequent = np.logical_and.reduce([np.isin(_cells(anchors[sent], row), cells) for row, (_, cells) in enumerate(sketch.value)])
            head = np.flatnonzero(_changes(rows[sent], places[sent], starts[sent] - np.arange(len(sent)), again[sent]) | frequent)
            runs = sent[head]
            yield table(keys[runs], starts[runs], -again[runs].astype(np.int32),
                        meet=pa.array(np.where(frequent[head], hashes[runs], anchors[runs]).view(np.int64)),
                        hashes=pa.ListArray.from_arrays(pa.array(np.r_[head, len(sent)], pa.int32()), pa.array(hashes[sent].view(np.int64))))

            known = np.flatnonzero(again)
            head = np.flatnonzero(_changes(rows[known], starts[known] - np.arange(len(known))))
            runs = known[head]
            # Final runs need no company: their own place spreads them over the tasks.
            spread = (keys[runs].view(np.uint64) + starts[runs].astype(np.uint64)) * np.uint64(MULTIPLIER)
            yield table(keys[runs], starts[runs], np.diff(np.r_[head, len(known)]), meet=pa.array(spread.view(np.int64)),
                        hashes=pa.array([[]] * len(runs), pa.list_(pa.int64())))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep windows whose hash another one has too. A task sees all windows that may be equal."""
        parts = []
        for batch in batches:
            final = pa.array(batch.column("n").to_numpy() > 0)
            yield batch.filter(final).select(["key", "start", "n"])
            parts.append(batch.filter(pc.invert(final)))
        if parts:
            runs = pa.Table.from_batches(parts).combine_chunks()
            sizes = runs.column("hashes").combine_chunks().value_lengths().to_numpy()
            hashes = runs.column("hashes").combine_chunks().flatten().to_numpy()
            order = np.argsort(hashes, kind="stable")
            new = np.r_[_changes(hashes[order]), True]
            repeated = np.zeros(len(hashes), bool)
            repeated[order] = ~(new[:-1] & new[1:])
            rows = np.repeat(np.arange(len(sizes)), sizes)
            keep = np.flatnonzero(repeated & (runs.column("n").to_numpy() == 0)[rows])
            head = np.flatnonzero(_changes(rows[keep], keep - np.arange(len(keep))))
            at = keep[head]
            starts = runs.column("start").to_numpy()[rows[at]] + at - (np.cumsum(sizes) - sizes)[rows[at]]
            yield table(runs.column("key").to_numpy()[rows[at]], starts, np.diff(np.r_[head, len(keep)]))

    tasks = max(8, n_bytes // 6 // TASK_WINDOWS)
    return (texts.mapInArrow(suspects, f"{found}, meet long, hashes array<long>").repartition(tasks, "meet")
            .mapInArrow(resolve, found))


def remove_repeated(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept), one row per input row.

    A word goes if a window that covers it occurs anywhere else, in the same document or another;
    all copies go, the first included. ``kept`` joins the other words by single spaces.

    A null text has no words; a null id stays null; repeated rows are copies of each other, so their
    windows go; an empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(id_col, text).alias("key"))
    runs = (repeated_windows(rows.select("key", "text"), window).groupBy("key")
            .agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts, ns in zip(batch.column("text"), batch.column("starts"), batch.column("ns")):
                words = text.as_py().encode().split()
                if starts.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    begin = starts.values.to_numpy()
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + ns.values.to_numpy() + window - 1, -1)
                    left = [words[i] for i in np.flatnonzero(edge[:-1].cumsum() == 0)]
                else:
                    left = words
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.join(runs, "key", "left").select("doc_id", "text", "starts", "ns")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeated passages of 35 words and more take away, and a digest of the rest."""
    cut = remove_repeated(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
