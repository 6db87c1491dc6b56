"""Discover and read files in delivery folders, and group them into books (logical workbooks).

Files are listed and read on executors with PyArrow. Spark's built-in file sources would skip empty files (left by
failed downloads) and names that start with an underscore, and would open files that were not requested.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.operators.joins import skew_join
from coverledger.session import add_package_to_worker_path, get_shuffle_partitions
from coverledger.sources.storage import exists, get_qualified_uri, materialize
from coverledger.sources.tables import Inputs, MissingInputError, Tables

# Folder or file paths, either listed in order of preference or keyed by priority.
Locations = Sequence[str] | Mapping[int, str]
# How files are grouped into books: a rule name, a regular expression or a manifest.
BookGrouping = str | DataFrame

# Each pattern is matched against a file's path relative to its location. The first capture group is the book name.
BOOK_GROUPING_PATTERNS = {"file": "(?s)(.*)", "folder": "(?s)(.*/|)", "location": "()"}
# A sales book is a single file. A roster or rate card may span several files, and copies are often named differently.
DEFAULT_GROUPING_RULES = {"sales": "file", "roster": "folder", "rates": "folder"}
DELIVERY_TABLES = {
    "sales": "workbook_files",
    "roster": "staff_workbooks",
    "rates": "rate_workbooks",
}

MANIFEST: schemas.Schema = {
    "input": "string",
    "book_id": "bigint",
    "priority": "int",
    "file": "string",
}

_WORKBOOK_PATTERN = r"(?i)\.xlsx\z"
# Matches Excel lock files, hidden files, and anything under an underscore-prefixed folder such as "_old".
_IGNORED_PATH_PATTERN = r"(^|/)(~\$|\.|_[^/]*/)"
_LISTING_SCHEMA = "priority int, file string, is_folder boolean"
_BYTES_PER_BATCH = 16 << 20


def read_deliveries(
    spark: SparkSession, locations: Locations, books: BookGrouping = "file"
) -> DataFrame:
    """Read each file in ``locations`` once, returning ``path``, ``book_id``, ``priority`` and ``content``.

    ``books`` alone determines which files are grouped as parts or copies of the same book:

    - ``file``: group by path relative to the location. If every location is a single file, they form one book.
    - ``folder``: group by parent folder relative to the location. Top-level files form one book.
    - ``location``: group all files into one book.
    - Any other string is a regular expression matched against the relative path. Its first group is the book name.
    - A manifest has one row per expected file: ``book_id``, ``priority`` and ``file``, the path relative to that
      priority's location. An optional ``path`` column overrides the reported path. Only a manifest can detect that
      part of a book was never delivered.

    Expected files that are missing have null ``content``. Files not assigned to a book have null ``content`` and
    ``book_id``. With a manifest, these are the unlisted files. Otherwise, they are xlsx files that are hidden, are
    lock files, do not match the pattern, or are byte-identical to another part of the book (e.g. a repeated download).
    """
    input_locations = _InputLocations(spark, locations)
    if isinstance(books, DataFrame):
        return materialize(
            input_locations.with_content(
                _assign_books_by_manifest(input_locations, books)
            )
        )
    if not any(
        exists(spark, location) for location in input_locations.locations.values()
    ):
        raise MissingInputError(
            f"no workbooks found; looked in {', '.join(input_locations.locations.values())}"
        )
    if books == "file" and all(
        location.lower().endswith(".xlsx")
        for location in input_locations.locations.values()
    ):
        books = "location"
    files = materialize(
        input_locations.with_content(
            _assign_books_by_pattern(
                input_locations, BOOK_GROUPING_PATTERNS.get(books, books)
            )
        )
    )
    return files if books == "file" else _deduplicate_files(files)


def delivered_files(
    spark: SparkSession,
    data_dir: str,
    name: str,
    locations: Locations = (),
    books: BookGrouping | None = None,
) -> DataFrame:
    """Read the files for input ``name`` from ``locations``, or from its delivery table if no locations are given.

    A single manifest may cover all inputs. Inputs that it does not list fall back to their default grouping rule.
    """
    if not locations:
        return Tables(spark, data_dir).read(DELIVERY_TABLES[name])
    if isinstance(books, DataFrame) and "input" in books.columns:
        books = books.filter(F.col("input") == name)
        books = None if books.isEmpty() else books
    return read_deliveries(
        spark, locations, DEFAULT_GROUPING_RULES[name] if books is None else books
    )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``content`` of every xlsx file under ``folder``, which may also be a single file."""
    if not exists(spark, folder):
        raise MissingInputError(f"no workbooks found; looked in {folder}")
    input_locations = _InputLocations(spark, [folder])
    files = (
        input_locations.files()
        .filter(F.col("file").rlike(_WORKBOOK_PATTERN))
        .withColumn("book_id", F.xxhash64("file"))
    )
    return materialize(input_locations.with_content(files).select("path", "content"))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a manifest for all inputs from Parquet, or CSV with header ``input,book_id,priority,file``."""
    if not exists(spark, path):
        raise MissingInputError(f"there is no manifest at {path}")
    is_csv = path.lower().endswith(".csv")
    manifest = (
        spark.read.csv(path, header=True, escape='"')
        if is_csv
        else spark.read.parquet(path)
    )
    if missing_cols := [name for name in MANIFEST if name not in manifest.columns]:
        raise schemas.SchemaError(
            f"manifest: columns {', '.join(missing_cols)} are missing"
        )
    is_valid_input = F.col("input").isin(*Inputs._fields).eqNullSafe(True)
    _raise_on_manifest_violations(
        manifest.filter(~is_valid_input),
        f"the input must be one of {', '.join(Inputs._fields)}",
    )
    return manifest


class _InputLocations:
    """Source locations for a single input, keyed by priority."""

    def __init__(self, spark: SparkSession, locations: Locations) -> None:
        add_package_to_worker_path(spark)
        prioritized_locations = (
            locations.items()
            if isinstance(locations, Mapping)
            else enumerate(locations, 1)
        )
        self.locations = {
            priority: location.rstrip("/")
            for priority, location in prioritized_locations
        }
        self._addresses = {
            priority: get_qualified_uri(spark, location)
            for priority, location in self.locations.items()
        }
        self._spark = spark
        self._tasks = get_shuffle_partitions(spark)
        map_literals = (F.lit(item) for pair in self.locations.items() for item in pair)
        self.by_priority = F.create_map(*map_literals).cast("map<int, string>")

    def files(self) -> DataFrame:
        """List all files recursively as ``priority``, ``file`` and ``path``. Subfolders are listed in parallel.

        ``file`` is the path relative to the location, and is empty if the location is itself a file.
        """
        entries = self._spark.range(1).select(
            F.explode(F.map_keys(self.by_priority)).alias("priority")
        )
        entries = entries.selectExpr("priority", "'' AS file", "true AS is_folder")
        for recursive in (False, True):
            expand_folders = partial(_expand_folders, self._addresses, recursive)
            entries = entries.repartition(self._tasks, "priority", "file").mapInArrow(
                expand_folders, _LISTING_SCHEMA
            )
        path = F.concat_ws(
            "/", self.by_priority[F.col("priority")], F.nullif("file", F.lit(""))
        )
        return materialize(
            entries.filter("NOT is_folder").select(
                "priority", "file", path.alias("path")
            )
        )

    def with_content(self, files: DataFrame) -> DataFrame:
        """Load ``content`` for rows with a non-null ``file`` and ``book_id``. Only file metadata is shuffled."""
        repartitioned = files.select("path", "book_id", "priority", "file").repartition(
            self._tasks, "path"
        )
        return repartitioned.mapInArrow(
            partial(_read_files, self._addresses),
            schemas.to_ddl(schemas.WORKBOOK_FILES),
        )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use on executors."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _assign_books_by_pattern(
    input_locations: _InputLocations, pattern: str
) -> DataFrame:
    relative_path = F.coalesce(
        F.nullif("file", F.lit("")), F.substring_index("path", "/", -1)
    )
    book_name = F.when(
        relative_path.rlike(pattern) & ~F.col("file").rlike(_IGNORED_PATH_PATTERN),
        F.regexp_extract(relative_path, pattern, 1),
    )
    found_files = (
        input_locations.files()
        .filter(relative_path.rlike(_WORKBOOK_PATTERN))
        .withColumn("book", book_name)
    )
    book_names = found_files.select("book").dropna().distinct()
    expected_copies = book_names.select(
        "book", F.explode(input_locations.by_priority).alias("priority", "location")
    )
    missing_copies = expected_copies.join(
        found_files, ["book", "priority"], "left_anti"
    )
    placeholder_rows = missing_copies.selectExpr(
        "book", "priority", "concat_ws('/', location, nullif(book, '')) AS path"
    )
    book_id = F.when(F.isnotnull("book"), F.xxhash64("book"))
    return found_files.unionByName(
        placeholder_rows, allowMissingColumns=True
    ).withColumn("book_id", book_id)


def _deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by content hash within each book and location, keeping the one with the shortest path.

    Duplicates remain in the result with null ``book_id`` and ``content``.
    """
    dedup_keys = ["book_id", "priority", "digest"]
    digests = (
        files.filter("length(content) > 0")
        .withColumn("digest", F.sha2("content", 256))
        .drop("content")
    )
    shortest_path = F.min(F.struct(F.length("path"), "path"))["path"].alias("first")
    duplicate_groups = materialize(
        digests.groupBy(dedup_keys)
        .agg(shortest_path, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    if duplicate_groups.isEmpty():
        return files
    duplicates = skew_join(digests, duplicate_groups, dedup_keys).filter(
        "path <> first"
    )
    duplicate_flags = materialize(
        duplicates.selectExpr("path", "priority", "true AS is_surplus")
    )
    masked_cols = {
        name: F.when(F.isnull("is_surplus"), F.col(name))
        for name in ("book_id", "content")
    }
    return (
        files.join(duplicate_flags, ["path", "priority"], "left")
        .withColumns(masked_cols)
        .select(files.columns)
    )


def _assign_books_by_manifest(
    input_locations: _InputLocations, manifest: DataFrame
) -> DataFrame:
    if missing_cols := {"book_id", "priority", "file"} - set(manifest.columns):
        raise schemas.SchemaError(
            f"manifest: columns {', '.join(sorted(missing_cols))} are missing"
        )
    typed_manifest = manifest.withColumns(
        {name: F.col(name).try_cast(MANIFEST[name]) for name in ("book_id", "priority")}
    )
    location = input_locations.by_priority[F.col("priority")]
    relative_path = F.coalesce("file", F.lit(""))
    reported_path = F.coalesce(
        *{"path"} & set(manifest.columns),
        F.concat_ws("/", location, F.nullif(relative_path, F.lit(""))),
    )
    expected_files = materialize(
        typed_manifest.select(
            "book_id",
            "priority",
            relative_path.alias("file"),
            reported_path.alias("name"),
        ).distinct()
    )
    _raise_on_manifest_violations(
        expected_files.filter(F.isnull("book_id") | F.isnull(location)),
        "a file needs a book and a priority's location",
    )
    keys = expected_files.selectExpr(
        "explode(array('file ' || priority || '/' || file, 'path ' || name)) AS entry"
    )
    _raise_on_manifest_violations(
        keys.groupBy("entry").count().filter("count > 1"),
        "a file is listed in more than one way",
    )
    joined = expected_files.join(input_locations.files(), ["priority", "file"], "full")
    return joined.withColumns(
        {
            "path": F.coalesce("name", "path"),
            "file": F.when(F.isnotnull("path"), F.col("file")),
        }
    )


def _raise_on_manifest_violations(violations: DataFrame, rule: str) -> None:
    if sample_rows := violations.take(3):
        raise schemas.SchemaError(
            f"manifest: {rule}; see {', '.join(str(row.asDict()) for row in sample_rows)}"
        )


def _expand_folders(
    addresses: Mapping[int, str], recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row with its entries. Locations that are files are kept; missing ones are dropped."""
    resolved_locations = {
        priority: resolve_filesystem(uri) for priority, uri in addresses.items()
    }
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch.filter(batch["is_folder"]).to_pylist():
            file_system, root = resolved_locations[folder["priority"]]
            entries = [
                file_system.get_file_info(f"{root}/{folder['file']}".rstrip("/"))
            ]
            if entries[0].type == FileType.Directory:
                entries = file_system.get_file_info(
                    FileSelector(entries[0].path, recursive=recursive)
                )
            existing_entries = (
                entry
                for entry in entries
                if entry.type in (FileType.File, FileType.Directory)
            )
            rows = [
                {
                    **folder,
                    "file": entry.path[len(root) + 1 :],
                    "is_folder": not entry.is_file,
                }
                for entry in existing_entries
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _read_files(
    addresses: Mapping[int, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each file into a ``content`` column, which is null if the file is missing or locked.

    Other errors may be transient, so they fail the task attempt and let Spark retry it.
    """
    resolved_locations = {
        priority: resolve_filesystem(uri) for priority, uri in addresses.items()
    }

    def read_content(
        book_id: int | None, priority: int, file: str | None
    ) -> bytes | None:
        if book_id is None or file is None:
            return None
        file_system, root = resolved_locations[priority]
        try:
            with file_system.open_input_file(
                f"{root}/{file}".rstrip("/")
            ) as input_file:
                return input_file.read()
        except (FileNotFoundError, PermissionError):
            return None

    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, row in enumerate(batch.drop_columns("path").to_pylist(), 1):
            contents.append(read_content(**row))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                metadata_batch = batch[
                    rows_read - len(contents) : rows_read
                ].drop_columns("file")
                yield metadata_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
