"""A Spark data source for the registry's published text files, plain or zipped.

``spark.read.format("registry_records")`` gives one row per record with the line
it begins on.  Each file is read as a stream by its own task, whatever its size:
a record ends at a line break outside quotes.  Files may lie anywhere that
``pyarrow.fs`` reaches (shared folders, HDFS, object storage).

An archive must have exactly one member with a safe path and a right checksum;
otherwise the load fails.
"""

from __future__ import annotations

import json
import posixpath
import zipfile
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

READ_BYTES = 8 * 1024 * 1024
SCHEMA = pa.schema([("mes", pa.string()), ("arquivo", pa.string()), ("linha", pa.int64()), ("registro", pa.string())])


class ArchiveRefused(ValueError):
    """An archive is malformed: wrong member count, unsafe path or bad checksum."""


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def file_digest(path: str) -> tuple[int, str]:
    """Size and SHA-256 of a file, read in pieces."""
    system, inner = storage(path)
    size, digest = 0, sha256()
    with system.open_input_stream(inner) as stream:
        while piece := stream.read(READ_BYTES):
            size += len(piece)
            digest.update(piece)
    return size, digest.hexdigest()


def only_member(archive: zipfile.ZipFile, name: str) -> zipfile.ZipInfo:
    members = [i for i in archive.infolist() if not i.is_dir()]
    if len(members) != 1:
        raise ArchiveRefused(f"{name}: expected one member, found {len(members)}")
    path = posixpath.normpath(members[0].filename.replace("\\", "/"))
    if path.startswith(("/", "..")) or ":" in path.split("/")[0]:
        raise ArchiveRefused(f"{name}: unsafe member path {members[0].filename!r}")
    return members[0]


def pieces(path: str) -> Iterator[bytes]:
    """Content of a plain file or of an archive's only member, a piece at a time."""
    def read(stream: BinaryIO) -> Iterator[bytes]:
        while piece := stream.read(READ_BYTES):
            yield piece

    system, inner = storage(path)
    with system.open_input_file(inner) as file:
        zipped = file.read(4) == b"PK\x03\x04"
        file.seek(0)
        if not zipped:
            yield from read(file)
            return
        name = posixpath.basename(path)
        try:
            with zipfile.ZipFile(file) as archive, archive.open(only_member(archive, name)) as member:
                yield from read(member)
        except zipfile.BadZipFile as e:
            raise ArchiveRefused(f"{name}: {e}") from e


def records(path: str) -> Iterator[list[tuple[int, str]]]:
    """Records of a file with the number of their first line, many at a time; blank lines are skipped."""
    line, begun, open_lines, rest = 0, 0, [], b""

    def complete(lines: list[bytes]) -> Iterator[tuple[int, str]]:
        nonlocal line, begun, open_lines
        for text in lines:
            line += 1
            quotes = text.count(b'"') % 2
            if open_lines:
                open_lines.append(text)
                if not quotes:
                    continue
                text, open_lines = b"\n".join(open_lines), []
            elif quotes:
                begun, open_lines = line, [text]
                continue
            else:
                begun = line
            if text := text.removesuffix(b"\r"):
                yield begun, text.decode("latin-1")

    for piece in pieces(path):
        first, *more = piece.split(b"\n")
        if more:
            yield list(complete([rest + first, *more[:-1]]))
            rest = more[-1]
        else:
            rest += first
    last = list(complete([rest])) if rest else []
    if open_lines:  # a quote that is never closed
        last.append((begun, b"\n".join(open_lines).decode("latin-1")))
    yield last


class RegistryFile(InputPartition):
    def __init__(self, month: str, path: str):
        self.month, self.path = month, path


class RecordReader(DataSourceReader):
    def __init__(self, files: list[list[str]]):
        self.files = files

    def partitions(self) -> list[RegistryFile]:
        return [RegistryFile(month, path) for month, path in self.files]

    def read(self, partition: RegistryFile) -> Iterator[pa.RecordBatch]:
        name = posixpath.basename(partition.path)
        for found in records(partition.path):
            if found:
                lines, texts = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(partition.month, len(lines)), pa.repeat(name, len(lines)), pa.array(lines), pa.array(texts)], schema=SCHEMA)


class RegistryRecords(DataSource):
    """Records of the files in the option ``files``, a JSON list of [month, path]."""

    @classmethod
    def name(cls) -> str:
        return "registry_records"

    def schema(self) -> str:
        return "mes string, arquivo string, linha long, registro string"

    def reader(self, schema) -> RecordReader:
        return RecordReader(json.loads(self.options["files"]))


def read_records(spark: SparkSession, files: list[tuple[str, str]]) -> DataFrame:
    """Records of (month, path) files: mes, arquivo, linha, registro."""
    spark.dataSource.register(RegistryRecords)
    return spark.read.format("registry_records").option("files", json.dumps(files)).load()
