"""Executor-side conversion of blocks of complete CSV records into parsed columns or raw records."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

from growthlens.sources.csv_ranges import blaming, read_header, find_record_ends


def column_names(header: Sequence[str]) -> list[str]:
    """Return the column names for a header, suffixing blank and duplicate names with their index."""
    counts = Counter(map(str.lower, header))
    return [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    ]


@dataclass
class CsvBlockParser:
    """Parses CSV blocks into one string column per name in `header`. Empty fields become null.

    By default, every file must start with that header (case-insensitive). With `by_name`, columns are resolved
    from each file's own header: extra columns are skipped, and missing ones are null unless they are `required`.
    """

    header: Sequence[str]
    by_name: bool = False
    required: Sequence[str] = ()
    pad_short_rows: bool = False
    _layouts: dict[str, list[str]] = field(default_factory=dict, init=False, repr=False)

    @property
    def columns(self) -> list[str]:
        """The names of the parsed columns."""
        return [f"c{i}" for i in range(len(self.header))]

    def __call__(
        self, path: str, records: bytes, has_header: bool
    ) -> list[pa.RecordBatch]:
        layout = self._layout_of(path) if self.by_name else self.columns
        with blaming(path):
            table = self._parse(
                records.removeprefix(BOM_UTF8) if has_header else records, layout
            )
            if has_header and not self.by_name:
                actual_header = [
                    name or "" for row in table[:1].to_pylist() for name in row.values()
                ]
                if list(map(str.lower, actual_header)) != list(
                    map(str.lower, self.header)
                ):
                    raise ValueError(
                        f"its header is {actual_header}, expected {list(self.header)}"
                    )
        return table[int(has_header) :].to_batches()

    def _layout_of(self, path: str) -> list[str]:
        """Map each field position in a file to its name in `columns`, or to a placeholder if it is skipped."""
        if path not in self._layouts:
            file_columns = [name.lower() for name in column_names(read_header(path))]
            column_mapping = dict(zip(map(str.lower, self.header), self.columns))
            if missing := [
                name for name in self.required if name.lower() not in file_columns
            ]:
                raise ValueError(f"{path} lacks the required columns {missing}.")
            if column_mapping.keys().isdisjoint(file_columns):
                raise ValueError(
                    f"{path} lacks all of the columns {list(self.header)}."
                )
            self._layouts[path] = [
                column_mapping.get(name, f"skipped{i}")
                for i, name in enumerate(file_columns)
            ]
        return self._layouts[path]

    def _parse(self, records: bytes, layout: list[str]) -> pa.Table:
        padded = []

        def pad_row(row: arrow_csv.InvalidRow) -> str:
            padded.append(row.text + "," * (row.expected_columns - row.actual_columns))
            return "skip" if row.actual_columns < row.expected_columns else "error"

        # Prepend a blank line so Arrow does not treat a leading U+FEFF as a byte order mark.
        table = arrow_csv.read_csv(
            pa.BufferReader(b"\n" + records),
            arrow_csv.ReadOptions(
                column_names=layout, use_threads=False, block_size=len(records) + 2
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True,
                invalid_row_handler=pad_row if self.pad_short_rows else None,
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(self.columns, pa.string()),
                include_columns=self.columns,
                include_missing_columns=True,
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        return (
            pa.concat_tables([table, self._parse("\n".join(padded).encode(), layout)])
            if padded
            else table
        )


def record_texts(path: str, records: bytes, has_header: bool) -> list[pa.RecordBatch]:
    """Return each record's `path` and raw `value`, without the trailing line feed. Blank records are included."""
    records = records.removeprefix(BOM_UTF8) if has_header else records
    records = records if records.endswith(b"\n") else records + b"\n"
    offsets = np.union1d([0, len(records)], find_record_ends(records)).astype(np.int32)
    raw = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(records)],
    )
    values = pc.binary_slice(raw, 0, -1)[int(has_header) :]
    return [pa.record_batch({"path": pa.repeat(path, len(values)), "value": values})]
