"""Records of CSV files whose quoted fields may hold line breaks, cut by many tasks per file.

Spark hands out large files in splits, and a split may begin inside a quoted field.
A first pass finds out, per split, whether a field is open at its end if none is at
its start, and if one is. Those two answers, followed from split to split, tell where
each split begins. A second pass joins the lines of each record; the few records that
run from one split into the next are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A line that begins outside quotes and leaves a quoted field open.
LEAVES_OPEN = r'^(?:(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*)?,)*"(?:[^"]|"")*$'


def csv_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """One row per record, in a column named record, without the files' headers and empty lines."""
    lines = _lines(spark, files)
    effects: dict[str, list[tuple[int, bool, bool]]] = {}
    for row in lines.mapInArrow(_effects, "file string, start long, closed boolean, opened boolean").collect():
        effects.setdefault(row.file, []).append((row.start, row.closed, row.opened))
    inside = set()  # splits that begin inside a quoted field
    for file, splits in effects.items():
        is_open = False
        for start, closed, opened in sorted(splits):
            if is_open:
                inside.add((file, start))
            is_open = opened if is_open else closed

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cut(rows, inside)

    schema = "file string, start long, part int, record string"
    records = lines.mapInArrow(cut, schema).where("part is null").select("record")
    if inside:
        cut_files = _lines(spark, sorted({file for file, _ in inside}))
        parts = cut_files.mapInArrow(cut, schema).where("part is not null")
        in_order = Window.partitionBy("file").orderBy("start", "part")
        # Parts before the first beginning belong to the header.
        owned = parts.withColumn("number", F.sum("part").over(in_order)).where("number > 0")
        text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "part", "record"))), lambda p: p.record), "\n")
        records = records.union(owned.groupBy("file", "number").agg(text.alias("record")).select("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")


def _lines(spark: SparkSession, files: list[str]) -> DataFrame:
    return spark.read.text(files, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )


def _runs(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Successive lines of one split, with the file and start of that split."""
    for batch in rows:
        text, file, start = (batch.column(name) for name in ("value", "file", "start"))
        first = 0
        while first < len(batch):
            key = (file[first].as_py(), start[first].as_py())
            same = pc.and_(pc.equal(file[first:], key[0]), pc.equal(start[first:], key[1]))
            length = pc.index(same, False).as_py()
            lines = text[first:] if length < 0 else text.slice(first, length)
            yield key, lines
            first += len(lines)


def _open_after(lines: pa.Array, is_open: bool) -> list[bool]:
    """Whether a quoted field is open after each line, given whether one is before the first."""
    data = lines.cast(pa.binary())
    outside = pc.match_substring_regex(data, LEAVES_OPEN)
    if not is_open and not pc.any(outside).as_py():
        return [False] * len(lines)
    # In an open field, a line reads as if it began with the quote that opened the field.
    quoted = pc.binary_join_element_wise(pa.scalar(b'"'), data, pa.scalar(b""))
    after = zip(outside.to_pylist(), pc.match_substring_regex(quoted, LEAVES_OPEN).to_pylist())
    return list(accumulate(after, lambda opened, line: line[opened], initial=is_open))[1:]


def _effects(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split, whether a field is open at its end: if none is at its start, and if one is."""
    ends: dict[tuple[str, int], tuple[bool, bool]] = {}
    for key, lines in _runs(rows):
        closed, opened = ends.get(key, (False, True))
        after = _open_after(lines, closed)[-1]
        ends[key] = after, after if opened == closed else _open_after(lines, opened)[-1]
    found = [dict(file=file, start=start, closed=closed, opened=opened) for (file, start), (closed, opened) in ends.items()]
    types = {"file": pa.string(), "start": pa.int64(), "closed": pa.bool_(), "opened": pa.bool_()}
    yield pa.RecordBatch.from_pylist(found, pa.schema(types))


def _cut(rows: Iterator[pa.RecordBatch], inside: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Whole records, with part null, and what splits hold of others: part 1 begins a record, part 0 goes on with it."""
    split, is_open, part, header, begun = None, False, None, False, []

    def batch(records: pa.Array, part: int | None) -> pa.RecordBatch:
        n = len(records)
        columns = [pa.array([split[0]] * n, pa.string()), pa.array([split[1]] * n, pa.int64()), pa.array([part] * n, pa.int32())]
        return pa.RecordBatch.from_arrays([*columns, records], ["file", "start", "part", "record"])

    def unfinished() -> Iterator[pa.RecordBatch]:
        if begun:
            yield batch(pa.array(["\n".join(begun)]), 0 if part == 0 or header else 1)

    for key, lines in _runs(rows):
        if key != split:
            yield from unfinished()
            split, is_open, begun = key, key in inside, []
            part, header = 0 if is_open else None, key[1] == 0
        states = _open_after(lines, is_open)
        if not (is_open or header or any(states)):
            yield batch(lines, None)
            continue
        whole: list[str] = []
        for line, is_open in zip(lines.to_pylist(), states):
            begun.append(line)
            if is_open:
                continue
            record, begun = "\n".join(begun), []
            if part == 0:
                yield batch(pa.array([record]), 0)
                part = None
            elif header:
                header = record in ("", "\r")
            else:
                whole.append(record)
        yield batch(pa.array(whole, pa.string()), None)
    yield from unfinished()
