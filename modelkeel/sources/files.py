"""Read and write whole files, such as documents, images and payloads, as ``(path, content)`` rows.

Spark's file sources skip names that start with ``_`` or ``.`` and cannot open names with a colon.
`write_files` percent-encodes those characters and `read_files` decodes them, so every path
round-trips and paths such as ``../x`` cannot escape the root directory.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.sources.filesystem import Folder

_UNSAFE_PATH_PATTERN = re.compile(r"(?<![^/])[_.]|:|%(?=5F|2E|3A|25)")
_ESCAPE_TO_CHAR = {"%5F": "_", "%2E": ".", "%3A": ":", "%25": "%"}
_MAX_OPEN_FILES = 16


def read_files(spark: SparkSession, root: str, name_pattern: str = "*") -> DataFrame:
    """Recursively read the non-empty files under ``root`` whose names match a glob pattern.

    Returns ``path`` (relative to the root), ``size_bytes`` and ``content``. A query that does not
    use ``content`` only lists the files.
    """
    folder = Folder(spark, root)
    reader = spark.read.format("binaryFile")
    files = reader.options(recursiveFileLookup=True, pathGlobFilter=name_pattern).load(
        root
    )
    path = F.substr("path", F.lit(len(folder.uri) + 2))
    for encoded, character in _ESCAPE_TO_CHAR.items():
        path = F.replace(path, F.lit(encoded), F.lit(character))
    return files.select(
        path.alias("path"), F.col("length").alias("size_bytes"), "content"
    )


def read_file_content(spark: SparkSession, root: str, path: Column) -> Column:
    """Return the bytes of the file at each row's ``path`` under ``root``, or null if missing.

    Unlike a join with `read_files`, this avoids a directory listing, opens only referenced files,
    and lets a streaming query read files written after it started.
    """
    uri = Folder(spark, root).uri

    def read_batch(paths: pa.Array) -> pa.Array:
        filesystem, base_path = _open_file_system(uri)
        indexed_paths = paths.dictionary_encode()
        full_paths = [
            f"{base_path}/{_encode_path(name)}"
            for name in indexed_paths.dictionary.to_pylist()
        ]
        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            contents = list(pool.map(partial(_read_bytes, filesystem), full_paths))
        return pa.array(contents, pa.binary()).take(indexed_paths.indices)

    return F.arrow_udf(read_batch, "binary")(path)


def make_file_reader(spark: SparkSession, root: str) -> Callable[[str], bytes]:
    """Return a function that tasks can call to read a file by its path relative to ``root``."""
    uri = Folder(spark, root).uri

    def read(path: str) -> bytes:
        filesystem, base_path = _open_file_system(uri)
        with filesystem.open_input_stream(
            f"{base_path}/{path}", compression=None
        ) as stream:
            return stream.read()

    return read


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``path`` under ``root``, from the executors."""
    folder = Folder(files.sparkSession, root)
    folder.create()
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _open_file_system(uri)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                _write_atomically(
                    filesystem,
                    f"{base_path}/{_encode_path(path.as_py())}",
                    content.as_buffer(),
                )
            yield batch.select(["path"])

    written_paths = files.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    written_paths.write.format("noop").mode("append").save()


def _encode_path(path: str) -> str:
    return _UNSAFE_PATH_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", path)


def _open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _read_bytes(system: fs.FileSystem, path: str) -> bytes | None:
    if not system.get_file_info(path).is_file:
        return None
    with system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _write_atomically(system: fs.FileSystem, path: str, content: pa.Buffer) -> None:
    """Write to a hidden temp file and rename it, so a failed task never exposes a partial file."""
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    system.create_dir(parent)
    with system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    system.move(temp_path, path)
