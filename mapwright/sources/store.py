"""Output tables that support safe overwrites, appends and resumed runs.

Spark writes every change to a new numbered directory under the table's path, and only committed
directories (those with a _SUCCESS marker) are read. An interrupted write therefore never corrupts
existing data, and a table can be overwritten by a query that reads from it. Nothing is ever
deleted: directories before the latest 'full' snapshot are history, to be expired by the storage
system's retention policy. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, raise_error, struct
from pyspark.sql.types import StructType

from mapwright.operators.constraints import LayerConstraints
from mapwright.operators.skew import lookup_join
from mapwright.session import new_scratch_dir, run_concurrently
from mapwright.sources.filesystem import Location, escape_glob

APPENDS_BEFORE_COMPACTION = 24

_ENTRY_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|added|declaration)(?:-(?P<tag>.+))?"
)


class Format(NamedTuple):
    name: str
    write_options: Mapping[str, object]
    read_options: Mapping[str, object]
    # Partition columns. A partitioned table is only ever overwritten in full.
    partition_by: Sequence[str] = ()


_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PARQUET = Format("parquet", {}, {})
TEXT = Format("text", {}, {})
# Null is written as an empty field and an empty string as "". On read, Spark substitutes nullValue
# for empty fields and then treats any match as null, so it must be a value that no field contains.
COMPRESSED_CSV = Format(
    "csv",
    {**_CSV_DIALECT, "compression": "gzip"},
    {
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)


class TableExistsError(Exception):
    """Raised when creating a table that already exists."""


class Table:
    """A versioned table. If ``schema`` is given, all rows are cast to it on write.

    A table may also have ``LayerConstraints``. They are stored with it and enforced on every later
    write by any writer: a violation raises ``ConstraintError`` and leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        form: Format = PARQUET,
    ) -> None:
        self.spark = spark
        self.path = path
        self.form = form
        self._columns = StructType.fromDDL(schema) if schema else None
        self._schema = self._columns
        self._location = Location(spark, path)
        self._known_complete: set[str] = set()

    def exists(self) -> bool:
        return bool(self._current(self._entries()))

    def tags(self) -> set[str]:
        """Return the tags of all committed writes, including superseded ones."""
        return {
            entry["tag"] for entry in filter(self._is_complete, self._entries())
        } - {None}

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            self._is_complete(entry) for entry in self._entries() if entry["tag"] == tag
        )

    def is_version(self, tag: str | None) -> bool:
        """Return whether the table exists and was last overwritten with this tag."""
        return [entry["tag"] for entry in self._current(self._entries())[-1:]] == [tag]

    def current_paths(self) -> list[str]:
        """Return the directories of the current table version, newest first."""
        return [f"{self.path}/{entry[0]}" for entry in self._current(self._entries())]

    def declaration(self) -> LayerConstraints | None:
        return self._declaration(self._entries())

    def read(self) -> DataFrame:
        paths = self.current_paths()
        if not paths and self._schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self._scan(paths, self._schema)

    def create(self, df: DataFrame) -> DataFrame:
        """Create the table and return its rows. Raise ``TableExistsError`` if it already exists."""
        if self.exists():
            raise TableExistsError(self.path)
        return self.replace(df)

    def create_if_absent(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the table's rows, calling ``build_df`` to create it only if it does not exist."""
        return self.read() if self.exists() else self.replace(build_df())

    def replace(
        self,
        df: DataFrame,
        tag: str | None = None,
        declaration: LayerConstraints | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` as a new version and return the stored rows.

        New constraints passed as ``declaration`` are committed together with the data.
        """
        self._write(df, "full", tag, declaration)
        return self.read()

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows atomically. ``df`` must contain the table's columns.

        A second append with the same ``tag``, such as a month or batch ID, is skipped, which makes
        reruns and resumed runs idempotent. The table is compacted once many appends have doubled
        its size, so the amortized compaction cost per append is no more than that of its own write.
        """
        if tag is not None and self.has(tag):
            return
        if self._columns is None and self.exists():
            df = _conform_to_schema(df, self._schema or self.read().schema)
        self._write(df, "added", tag)
        *delta_paths, base_path = self.current_paths()
        if delta_paths and len(delta_paths) % APPENDS_BEFORE_COMPACTION == 0:
            base_size, *delta_sizes = (
                Location(self.spark, path).extent()[1]
                for path in (base_path, *delta_paths)
            )
            if sum(delta_sizes) >= base_size:
                self.compact()

    def compact(self) -> None:
        """Rewrite the table as one snapshot, merging the small directories left by appends."""
        self.replace(self.read())

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        declaration: LayerConstraints | None = None,
    ) -> None:
        if tag is not None and not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(f"A tag is part of a folder name and cannot be {tag!r}.")
        if self._columns is not None:
            df = _conform_to_schema(df, self._columns)
        entries = self._entries()
        schema = df.schema.toNullable()
        declaration = declaration or self._declaration(entries)
        version = max((int(entry["number"]) for entry in entries), default=0) + 1
        dir_name = "-".join(filter(None, [f"{version:08}", kind, tag]))
        writer = df.write.format(self.form.name).options(**self.form.write_options)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", declaration is None
        )
        writer.save(
            f"{self.path}/{dir_name}", partitionBy=list(self.form.partition_by) or None
        )
        if declaration is not None:
            # Validate the written data before committing it with the _SUCCESS marker.
            existing_df = self.read() if kind == "added" else None
            declaration.require(
                self._scan([f"{self.path}/{dir_name}"], schema), existing_df
            )
            if kind == "full":
                self._location.create(
                    f"{version:08}-declaration", json.dumps(declaration._asdict())
                )
            self._location.create(f"{dir_name}/_SUCCESS")
        self._schema = schema

    def _scan(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        reader = self.spark.read.format(self.form.name).options(
            **self.form.read_options
        )
        return reader.load([escape_glob(path) for path in paths], schema=schema)

    def _entries(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(_ENTRY_NAME_PATTERN.fullmatch, sorted(self._location.children())),
            )
        )

    def _current(self, entries: list[re.Match]) -> list[re.Match]:
        current_entries = []
        for entry in filter(self._is_complete, reversed(entries)):
            current_entries.append(entry)
            if entry["kind"] == "full":
                break
        return current_entries

    def _declaration(self, entries: list[re.Match]) -> LayerConstraints | None:
        constraint_files = {
            entry["number"]: entry[0]
            for entry in entries
            if entry["kind"] == "declaration"
        }
        for base in self._current(entries)[-1:] if constraint_files else ():
            if base["number"] in constraint_files:
                return LayerConstraints(
                    **json.loads(
                        self._location.read_text(constraint_files[base["number"]])
                    )
                )
        return None

    def _is_complete(self, entry: re.Match) -> bool:
        name = entry[0]
        if name not in self._known_complete and entry["kind"] != "declaration":
            if self._location.exists(f"{name}/_SUCCESS"):
                self._known_complete.add(name)
        return name in self._known_complete


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns. A null in a NOT NULL column fails the write."""
    not_null_checks = {
        field.name: coalesce(field.name, raise_error(f"{field.name} must not be null."))
        for field in schema
        if not field.nullable
    }
    return df.select(*schema.names).to(schema.toNullable()).withColumns(not_null_checks)


class KeyedTable(Table):
    """A merge-on-read table with one current row per key. An upsert writes only its own rows.

    ``merge`` maps each non-key column to an aggregate. By default the highest revision wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, Column] | None = None,
    ) -> None:
        super().__init__(spark, path, f"{schema}, revision bigint")
        self.keys, self._merge = list(keys), merge

    def upsert(self, df: DataFrame, revision: int) -> None:
        """Insert or update rows by key. Each revision is applied only once."""
        updates_df = df.withColumn("revision", lit(revision))
        self.append(updates_df.sortWithinPartitions(self.keys[0]), tag=str(revision))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, filtered before merging to the first-key values in ``among``, if given."""
        updates_df = super().read()
        first_key = self.keys[0]
        if among is not None:
            # Files are sorted by this key, so a range filter lets the scan skip most of the data.
            updates_df = updates_df.filter(
                col(first_key).between(
                    *among.agg(F.min(first_key), F.max(first_key)).first()
                )
            )
            updates_df = lookup_join(
                updates_df, among.select(first_key).distinct(), [first_key], "left_semi"
            )
        return self._merged(updates_df).drop("revision")

    def compact(self) -> None:
        """Rewrite the table without its superseded rows."""
        self.replace(self._merged(super().read()).orderBy(*self.keys))

    def _merged(self, updates_df: DataFrame) -> DataFrame:
        merged_row = max_by(struct(*updates_df.drop(*self.keys).columns), "revision")
        if self._merge:
            aggregates = {**self._merge, "revision": F.max("revision")}
            merged_row = struct(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
        merged_df = updates_df.groupBy(*self.keys).agg(merged_row.alias("row"))
        return merged_df.select(*self.keys, "row.*").select(*self._columns.names)


class Store:
    """A job's output directory. Defaults to a new directory on the session's shared storage.

    With ``resume``, ``save`` reuses any table committed by a run with the same ``run_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        resume: bool = False,
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.resume = resume
        self.run_id = run_id
        self.folder = output_dir or new_scratch_dir(spark, "output")

    def table(
        self, name: str, schema: str | None = None, form: Format = PARQUET
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, form)

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, Column] | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, merge)

    def save(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Write the result of ``build_df`` as one step of a job and return the stored rows."""
        table = self.table(name)
        return (
            table.read() if self.keeps(name) else table.replace(build_df(), self.run_id)
        )

    def keeps(self, *names: str) -> bool:
        """Return whether ``save`` would reuse all of these tables instead of rebuilding them."""
        return self.resume and all(
            self.table(name).is_version(self.run_id) for name in names
        )

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Call ``save`` for several tables concurrently."""
        save_tasks = (
            partial(self.save, name, partial(tables.get, name)) for name in tables
        )
        return run_concurrently(self.spark, *save_tasks)
