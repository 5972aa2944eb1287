"""Extract ZIP archives of the four feeds on executors.

Members are streamed in blocks, so memory usage does not depend on their uncompressed size.
"""

import codecs
import hashlib
import io
import lzma
import re
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import SharedPath
from starloom.schemas import FEED_FILE_NAMES, Table
from starloom.sources.feeds import read_staged
from starloom.sources.store import TableStore, publish_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED_BUNDLES = Table(
    "feed_bundles",
    {
        "bundle_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
)

BLOCK_BYTES = 2**20

# Matches a field's opening quote and contents, and captures the closing quote if present.
_QUOTED_FIELD = re.compile(rb'"(?<![^,\n]")[^"]*(?:""[^"]*)*("?)')

# Executors write landed files with PyArrow, which supports these schemes but not these settings.
_LANDING_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")
_SPARK_ONLY_SETTINGS = ("access.key", "endpoint", "assumed.role.arn")

# Exceptions the standard library raises for a corrupt, encrypted or unsupported archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _iter_blocks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    with archive.open(member) as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block


def _drain(blocks: Iterable[bytes]) -> None:
    for _ in blocks:
        pass


def _open_validated_archive(
    content: bytes, inspect: Callable = _drain
) -> tuple[zipfile.ZipFile | None, dict]:
    """Return the archive and each member's ``inspect`` result, or ``(None, {})`` if a read fails."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return archive, {
            member: inspect(_iter_blocks(archive, member))
            for member in archive.infolist()
        }
    except _CORRUPT_ARCHIVE_ERRORS:
        return None, {}


def _find_feed_members(
    archive: zipfile.ZipFile | None,
) -> dict[str, zipfile.ZipInfo | None]:
    """Map each feed to its top-level member, or ``None``. Duplicate names use the last member."""
    members = (
        {member.filename: member for member in archive.infolist()} if archive else {}
    )
    return {
        feed: next((members[name] for name in names if name in members), None)
        for feed, names in FEED_FILE_NAMES.items()
    }


def _iter_bundles(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        yield from zip(batch["bundle_id"], batch["content"], strict=True)


def _resolve_supported_uri(spark: SparkSession, path: str) -> str:
    """Return the path's fully qualified URI.

    Raises ``ValueError`` if it relies on a scheme or Hadoop setting that PyArrow does not support.
    """
    uri = str(SharedPath(spark, path))
    scheme, bucket = urlsplit(uri)[:2]
    prefixes = f"fs.{scheme}", f"fs.{scheme}.bucket.{bucket}"
    conf_keys = [
        f"{prefix}.{setting}" for prefix in prefixes for setting in _SPARK_ONLY_SETTINGS
    ]
    unsupported_keys = list(filter(spark._jsc.hadoopConfiguration().get, conf_keys))
    if unsupported_keys or scheme not in _LANDING_SCHEMES:
        reason = ", ".join(unsupported_keys) or f"the scheme {scheme}"
        raise ValueError(
            f"PyArrow unpacks archives, and cannot reach {uri} through {reason}"
        )
    return uri


def _get_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _write_file_atomically(
    blocks: Iterable[bytes], filesystem: fs.FileSystem, folder: str, name: str
) -> str:
    """Write a file and return its SHA-256. Renaming a temporary file makes retries idempotent."""
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            stream.write(block)
            digest.update(block)
    filesystem.move(temp_path, f"{folder}/{name}")
    return digest.hexdigest()


class _CsvLayout:
    """A CSV file's encoding and the last record boundary in each block.

    Computed in a single pass without buffering the file's text.
    """

    def __init__(self, blocks: Iterable[bytes]):
        self.encoding, self.cuts = "utf-8", [0]
        decoder = codecs.getincrementaldecoder("utf-8")()
        # Parser state is carried between blocks as the shortest prefix that reproduces it.
        state, size = b"", 0
        for block in blocks:
            self._check_utf8(decoder, block)
            size += len(block)
            if size == len(block) and block.startswith(codecs.BOM_UTF8):
                self.cuts = [len(codecs.BOM_UTF8)]
                block = block.removeprefix(codecs.BOM_UTF8)
            state = self._scan(state + block, size)
        self._check_utf8(decoder, b"")
        self.unclosed = state == b'"'
        if not self.unclosed:
            self.cuts.append(size)

    def pieces(self, stream: io.BufferedIOBase) -> Iterator[str]:
        """Yield the decoded text in chunks aligned to record boundaries.

        A record with an unclosed quote would span the rest of the file, so it is replaced with a
        single quote character, which still parses as malformed.
        """
        stream.read(self.cuts[0])
        for start, stop in pairwise(self.cuts):
            yield stream.read(stop - start).decode(self.encoding)
        if self.unclosed:
            yield '"'

    def _check_utf8(self, decoder: codecs.IncrementalDecoder, block: bytes) -> None:
        try:
            decoder.decode(block, final=not block)
        except UnicodeDecodeError:
            self.encoding = "latin-1"

    def _scan(self, text: bytes, end_offset: int) -> bytes:
        """Record the offset after the last unquoted newline and return the final parser state."""
        line_end, unquoted_start, match = -1, 0, None
        for match in _QUOTED_FIELD.finditer(text):
            line_end = max(line_end, text.rfind(b"\n", unquoted_start, match.start()))
            unquoted_start = match.end()
        if (line_end := max(line_end, text.rfind(b"\n", unquoted_start))) >= 0:
            self.cuts.append(end_offset - len(text) + line_end + 1)
        if match and unquoted_start == len(text):
            return b'"' + match[1]
        return b"" if text[-1:] in (b"", b",", b"\n") else b"x"


def _repartition_bundles(bundles_df: DataFrame) -> DataFrame:
    """Repartition before extraction, as archives are cheap to shuffle but expensive to process."""
    return bundles_df.select("bundle_id", "content").repartition("bundle_id")


def extract_members(bundles_df: DataFrame, landing: str) -> DataFrame:
    """Extract feeds to ``<landing>/bundle_id=<id>/`` and return one row per bundle and feed.

    Extraction is lazy: the files are written when the returned DataFrame is evaluated.
    """
    uri = _resolve_supported_uri(bundles_df.sparkSession, landing)

    def extract_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _get_file_system(uri)
        for batch in batches:
            rows = []
            for bundle_id, content in _iter_bundles([batch]):
                archive, _ = _open_validated_archive(content)
                members = _find_feed_members(archive)
                for feed, member in members.items():
                    result = ("missing" if archive else "unreadable", None, None, None)
                    if member:
                        folder = f"{root}/bundle_id={bundle_id}"
                        digest = _write_file_atomically(
                            _iter_blocks(archive, member),
                            filesystem,
                            folder,
                            member.filename,
                        )
                        result = ("found", member.filename, member.file_size, digest)
                    rows.append((bundle_id, feed, *result, all(members.values())))
            yield pd.DataFrame(rows, dtype=object)

    schema = (
        "bundle_id bigint, feed string, status string, member_name string, size_bytes bigint, "
        "content_sha256 string, complete boolean"
    )
    return _repartition_bundles(bundles_df).mapInPandas(extract_partition, schema)


def read_members(bundles_df: DataFrame) -> DataFrame:
    """Read each bundle's feeds as numbered text chunks aligned to record boundaries.

    A large member is split into multiple rows that can be parsed in parallel. A feed that is
    ``missing`` or in an ``unreadable`` archive produces one row with null text.
    """

    def iter_chunk_rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        for bundle_id, content in _iter_bundles(batches):
            archive, layouts = _open_validated_archive(content, _CsvLayout)
            for feed, member in _find_feed_members(archive).items():
                if member is None:
                    yield bundle_id, feed, (
                        "missing" if archive else "unreadable"
                    ), 0, None
                    continue
                with archive.open(member) as stream:
                    for chunk_index, text in enumerate(layouts[member].pieces(stream)):
                        yield bundle_id, feed, "found", chunk_index, text

    def read_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for row in iter_chunk_rows(batches):
            rows.append(row)
            size += len(row[-1] or "")
            if size >= BLOCK_BYTES:
                yield pd.DataFrame(rows)
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows)

    schema = "bundle_id bigint, feed string, status string, piece_no int, text string"
    return _repartition_bundles(bundles_df).mapInPandas(read_partition, schema)


def unpack_archive(spark: SparkSession, archive_path: str, landing: str) -> None:
    """Extract the feeds from an archive of any size to ``landing``, using one task per feed."""
    if not SharedPath(spark, archive_path).exists():
        raise FileNotFoundError(archive_path)
    source_uri = _resolve_supported_uri(spark, archive_path)
    target = _resolve_supported_uri(spark, landing)
    # The last task validates the non-feed members.
    feeds = [*FEED_FILE_NAMES, None]

    def try_extract_feed(feed: str | None) -> str | None:
        filesystem, path = _get_file_system(source_uri)
        try:
            with filesystem.open_input_file(path) as file, zipfile.ZipFile(
                file
            ) as archive:
                members = _find_feed_members(archive)
                if feed is None:
                    for extra_member in set(archive.infolist()) - set(members.values()):
                        _drain(_iter_blocks(archive, extra_member))
                elif member := members[feed]:
                    _write_file_atomically(
                        _iter_blocks(archive, member),
                        *_get_file_system(target),
                        member.filename,
                    )
        except OSError:
            # Propagate storage errors so Spark retries the task.
            raise
        except _CORRUPT_ARCHIVE_ERRORS as error:
            return str(error)
        return None

    def extract_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"damage": [try_extract_feed(feeds[index]) for index in batch["id"]]}
            )

    tasks_df = spark.range(0, len(feeds), numPartitions=len(feeds))
    if (
        errors := tasks_df.mapInPandas(extract_partition, "damage string")
        .dropna()
        .collect()
    ):
        raise zipfile.BadZipFile(
            f"{archive_path} is not a readable archive: {errors[0].damage}"
        )


def extract_bundles(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Extract every archive in the ``feed_bundles`` table to ``<target>/landing``.

    Returns the stored manifest, with the extraction status of each bundle and feed.
    """
    location = TableStore(spark, target).location
    manifest_df = extract_members(
        read_staged(spark, folder, FEED_BUNDLES), f"{location}/landing"
    )
    return publish_table(manifest_df, location, "landed_members")
