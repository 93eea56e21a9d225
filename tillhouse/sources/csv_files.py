"""Ingest source CSV files into the bronze layer and read them.

Bronze stores every source line verbatim. To avoid processing a large file in a single task,
each input split is written as a separate chunk::

    bronze/offset=<starting byte offset of the chunk>/source_file=<relative source path>/part-*.txt

A file consists of its chunks in offset order, and only the chunk at offset 0 contains the header.
The readers in this module accept either a bronze directory or a plain directory of CSV files, and
record each row's original file in ``source_file``.

Lines are terminated only by a line feed and are split into fields with built-in expressions. Spark's
CSV parser also ends a line at a lone carriage return, skips lines made up of control characters and
fails on very wide lines, so it is used only for files with multiline fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    startswith,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillhouse.functions.csv_text import (
    field_value,
    parse_header,
    is_blank,
    quote_field,
    split_fields,
    strip_trailing_cr,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.schema import RAW_SCHEMA, struct_of
from tillhouse.sources.files import (
    StoragePath,
    read_first_bytes,
    limit_listing_parallelism,
    require_disjoint_paths,
)
from tillhouse.sources.workspace import materialize

Binding = Literal["position", "name"]

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}
# With LF as the only separator, lines from a CRLF file keep their trailing carriage return.
LINE_OPTIONS = {"lineSep": "\n"}
LINE_SCHEMA = struct_of({"line_text": StringType()})
LINE_COLUMNS = ("source_file", "split", "line_id", "line_text")

_FIRST_CHUNK_PARTITION = "offset=0"
_CHUNK_PARTITION_SCHEMA = struct_of({"offset": LongType(), "source_file": StringType()})
_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


def relative_source_path(
    root: StoragePath, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    return _decode_path(substr(col(uri_col), lit(len(root.folder_uri()) + 1))).alias(
        "source_file"
    )


def _decode_path(path: Column) -> Column:
    # A plus sign in a path is literal, so escape it to keep it from being decoded as a space.
    return url_decode(replace(path, lit("+"), lit("%2B")))


def with_source_metadata(df: DataFrame, root: StoragePath) -> DataFrame:
    """Add ``source_file``, ``split`` and ``file_size`` to rows read from non-bronze files under ``root``."""
    return df.select(
        relative_source_path(root),
        _split_offsets(lit(0)),
        *df.columns,
        "_metadata.file_size",
    )


def _split_offsets(chunk_offset: Column) -> Column:
    return array(chunk_offset, "_metadata.file_block_start").alias("split")


def _read(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    """Read the columns of ``schema`` along with each row's ``source_file``, input ``split`` and chunk size."""
    root = StoragePath(spark, path)

    def load(
        paths: list[str], read_schema: StructType, **layout_options: str | bool
    ) -> DataFrame:
        with limit_listing_parallelism(spark):
            return spark.read.load(paths, fmt, read_schema, **layout_options, **options)

    if not root.holds(_FIRST_CHUNK_PARTITION):
        return with_source_metadata(
            load([path], schema, header=True, recursiveFileLookup=True), root
        )

    def read_chunks(partitions: list[str], header: bool) -> DataFrame:
        read_schema = StructType([*schema, *_CHUNK_PARTITION_SCHEMA])
        df = load(
            [f"{path}/{name}" for name in partitions],
            read_schema,
            header=header,
            basePath=path,
        )
        return df.select(
            "source_file",
            _split_offsets(col("offset")),
            *schema.names,
            "_metadata.file_size",
        )

    first_chunks = read_chunks([_FIRST_CHUNK_PARTITION], header=True)
    other_partitions = [
        name
        for name in root.child_names()
        if name.startswith("offset=") and name != _FIRST_CHUNK_PARTITION
    ]
    return (
        first_chunks.union(read_chunks(other_partitions, header=False))
        if other_partitions
        else first_chunks
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of every file as ``line_text``. ``split`` and ``line_id`` define the order within a file."""
    return _read(spark, path, "text", LINE_SCHEMA, LINE_OPTIONS).withColumn(
        "line_id", monotonically_increasing_id()
    )


def list_source_files(lines: DataFrame, path: str) -> DataFrame:
    """List the input files of a ``scan_lines`` result as ``source_file``, including zero-byte files.

    A bronze directory contains only chunks, so it yields no rows.
    """
    spark = lines.sparkSession
    root = StoragePath(lines.sparkSession, path)
    return _build_file_listing(
        spark, root, [] if root.holds(_FIRST_CHUNK_PARTITION) else lines.inputFiles()
    )


def _build_file_listing(
    spark: SparkSession, root: StoragePath, uris: list[str], **columns: list
) -> DataFrame:
    """Return one row per file, with its path relative to ``root`` as ``source_file`` and its values in ``columns``."""
    listing = spark.createDataFrame(
        pa.table({"uri": pa.array(uris, pa.string()), **columns})
    )
    listing = listing.withColumn("uri", regexp_replace("uri", ":///", ":/"))
    return listing.select(relative_source_path(root, "uri"), *columns)


def scan_verbatim(spark: SparkSession, path: str) -> DataFrame:
    """Like ``scan_lines``, but restore the byte-order marks (BOMs) that Spark's reader strips.

    An empty file yields one empty line. Large files are checked for a BOM by reading their first
    bytes; small or compressed files require an extra scan.
    """
    lines = scan_lines(spark, path).withColumn("piece", _chunk_id(col("split")[0]))
    uris = _files_to_probe_for_bom(lines)
    chunks = materialize(
        (
            _detect_bom_by_first_bytes(spark, path, uris)
            if uris
            else _detect_bom_by_size(lines)
        ),
        "csv-pieces",
    )
    empty_files = list_source_files(lines, path).join(
        chunks, "source_file", "left_anti"
    )

    bom_chunks = chunks.filter("has_mark").drop("source_file")
    if not bom_chunks.isEmpty():
        is_chunk_start = _is_first_in_run(when(col("split")[1] == 0, col("piece")))
        # Broadcast, since a shuffle would scatter each chunk's lines. The table is smaller than Spark's own file index.
        lines = lines.withColumn("is_opening", is_chunk_start).join(
            broadcast(bom_chunks), "piece", "left"
        )
        bom = when(col("is_opening") & col("has_mark"), _BYTE_ORDER_MARK).otherwise("")
        lines = lines.withColumn("line_text", concat(bom, "line_text"))
    placeholders = empty_files.select("source_file", lit([0, 0]), lit(0), lit(""))
    return lines.select(*LINE_COLUMNS).union(placeholders)


def _chunk_id(offset: Column) -> Column:
    return concat_ws("/", offset, "source_file").alias("piece")


def _files_to_probe_for_bom(lines: DataFrame) -> list[str]:
    """Return all input files of ``lines``, or an empty list if any is compressed or their average size is too small.

    A small file costs more to open than to read, so those are left to the executors to open in parallel.
    """
    open_cost = (
        lines.sparkSession._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    scans = lines._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )
    uris = (
        lines.inputFiles()
        if total_bytes >= open_cost * len(lines._jdf.inputFiles())
        else []
    )
    return [] if any(re.search(_COMPRESSED, uri) for uri in uris) else uris


def _detect_bom_by_first_bytes(
    spark: SparkSession, path: str, uris: list[str]
) -> DataFrame:
    """Check each file's first bytes for a BOM and return ``source_file``, ``piece`` and ``has_mark``.

    Empty and BOM-only files have no lines and are excluded.
    """
    root = StoragePath(spark, path)
    bom = _BYTE_ORDER_MARK.encode()
    files = _build_file_listing(
        spark, root, uris, start=read_first_bytes(spark, uris, len(bom) + 1)
    ).withColumn("offset", lit(0))
    if root.holds(_FIRST_CHUNK_PARTITION):
        files = files.withColumns(
            {
                name: _decode_path(regexp_extract("source_file", f"{name}=([^/]*)", 1))
                for name in _CHUNK_PARTITION_SCHEMA.names
            }
        )
    has_bom = startswith("start", lit(bom)).alias("has_mark")
    return files.filter(~col("start").isin(b"", bom)).select(
        "source_file", _chunk_id(col("offset")), has_bom
    )


def _detect_bom_by_size(lines: DataFrame) -> DataFrame:
    """Like ``_detect_bom_by_first_bytes``, but use a full scan.

    A file has a BOM if it is three bytes larger than the total size of its lines.
    """
    # The last line may have no line feed, and the size comparison is meaningless for compressed files.
    extra_bytes = F.max("file_size") - F.sum(octet_length("line_text") + 1)
    has_bom = extra_bytes.isin(2, 3) & ~col("source_file").rlike(_COMPRESSED)
    return lines.groupBy("source_file", "piece").agg(has_bom.alias("has_mark"))


def _is_first_in_run(group_key: Column) -> Column:
    """Flag the first row in each run of consecutive rows with the same ``group_key``, in read order.

    Null keys are ignored. A window function would require a shuffle; this sends only one hash per row to Python.
    """

    @arrow_udf("boolean")
    def flag_run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_hash = None
        for hashes in batches:
            non_null = hashes.drop_null().to_numpy()
            is_start = np.zeros(len(hashes), bool)
            if len(non_null):
                is_start[np.asarray(hashes.is_valid())] = np.append(
                    non_null[0] != last_hash, non_null[1:] != non_null[:-1]
                )
                last_hash = non_null[-1]
            yield pa.array(is_start)

    return flag_run_starts.asNondeterministic()(
        when(group_key.isNotNull(), xxhash64(group_key))
    )


def _in_first_split() -> Column:
    return (col("split")[0] == 0) & (col("split")[1] == 0)


def split_records(lines: DataFrame) -> DataFrame:
    """Return ``source_file`` and the still-quoted ``fields`` of each line, skipping headers and blank lines."""
    is_header = _is_first_in_run(when(_in_first_split(), col("source_file")))
    records = lines.filter(~is_blank(col("line_text"))).filter(~is_header)
    # Wrap the split in a generator so it runs once per line, not again for each field a downstream filter references.
    fields = explode(array(split_fields(strip_trailing_cr(col("line_text")))))
    return records.select("source_file", fields.alias("fields"))


def bind_by_position(records: DataFrame, schema: StructType) -> DataFrame:
    """Map the leading fields from ``split_records`` to the columns of ``schema`` by position."""
    columns = (
        field_value(get("fields", index)).alias(name)
        for index, name in enumerate(schema.names)
    )
    return records.select("source_file", *columns)


def first_line() -> Column:
    """Return an aggregate over ``scan_lines`` that selects the first line, as a struct that sorts in file order."""
    return F.min(struct("split", "line_id", "line_text"))


def land_raw(
    spark: SparkSession,
    src: str,
    dest: str,
    *,
    multiline: bool = False,
    allow_empty: bool = False,
) -> None:
    """Overwrite the bronze directory ``dest`` with the lines of the file or directory ``src``, without a shuffle.

    Files are preserved byte for byte, except that a missing final line feed is added. Files with line
    breaks inside quoted fields are not splittable, so ``multiline`` repartitions each into a single chunk.

    A missing source raises ``FileNotFoundError`` and leaves bronze unchanged. Unless ``allow_empty`` is
    set, so does an empty source, which would otherwise truncate every layer. Spark cannot read files
    whose names start with ``_`` or ``.``, so any such file other than a marker file raises ``ValueError``.
    """
    if not StoragePath(spark, src).exists():
        raise FileNotFoundError(f"no delivery at {src}")
    require_disjoint_paths(spark, src, dest)
    if skipped_files := StoragePath(spark, src).skipped_data():
        raise ValueError(
            f"these cannot be read until they are renamed: {', '.join(skipped_files)}"
        )
    if not allow_empty and scan_lines(spark, src).isEmpty():
        raise FileNotFoundError(f"the delivery at {src} holds no lines")
    write_pieces(scan_verbatim(spark, src), dest, whole_files=multiline)


def write_pieces(
    lines: DataFrame, dest: str, *, whole_files: bool = False, regroup: bool = False
) -> None:
    """Overwrite the bronze directory ``dest`` with ``lines``, which must contain ``LINE_COLUMNS``.

    One chunk is written per input split, or per file if ``whole_files`` is set. Set ``regroup`` to
    repartition lines that are no longer partitioned by their input split.
    """
    lines = lines.withColumn(
        "offset", lit(0) if whole_files else col("split")[0] + col("split")[1]
    )
    if whole_files or regroup:
        lines = lines.repartition("source_file", "offset")
    (
        lines.sortWithinPartitions("offset", "source_file", "split", "line_id")
        .select("offset", "source_file", "line_text")
        .write.partitionBy("offset", "source_file")
        # The first chunk must be a single file, or the first line of each part file would be read as a header.
        .save(
            dest,
            "text",
            "overwrite",
            partitionOverwriteMode="static",
            maxRecordsPerFile=0,
        )
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_SCHEMA,
    bind: Binding = "position",
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that each start with a header, returning ``source_file`` and string columns.

    Blank lines are skipped, missing and empty fields become null, extra fields are dropped and
    values are not trimmed. Binding by ``position`` maps the leading fields to the columns of ``schema``
    regardless of the header. Binding by ``name`` matches columns against each file's own header,
    ignoring case and surrounding spaces.
    """
    if bind not in get_args(Binding):
        raise ValueError(f"bind must be 'position' or 'name', not {bind!r}")

    def read_multiline(record_schema: StructType) -> DataFrame:
        # Add an unselected column: the parser skips the rest of a line only if some column is pruned.
        read_schema = StructType(
            [*record_schema, StructField("_surplus", StringType())]
        )
        options = CSV_DIALECT | _multiline_options(spark, path)
        return _read(spark, path, "csv", read_schema, options).select(
            "source_file", *record_schema.names
        )

    lines = _read(spark, path, "text", LINE_SCHEMA, LINE_OPTIONS)
    if bind == "position":
        return (
            read_multiline(schema)
            if multiline
            else bind_by_position(split_records(lines), schema)
        )

    layouts = _read_layouts(spark, path, schema)
    columns = _named_fields(schema)
    if multiline:
        num_fields = layouts.agg(F.max(array_max("positions"))).first()[0] or 1
        positional_schema = struct_of(
            {f"field_{index}": StringType() for index in range(num_fields)}
        )
        records = read_multiline(positional_schema).select(
            "source_file", array(positional_schema.names).alias("fields")
        )
    else:
        records = split_records(lines)
        columns = map(field_value, columns)
    return (
        lookup_join(records, layouts, "source_file")
        .select("source_file", *columns)
        .toDF("source_file", *schema.names)
    )


def scan_lines_with_fields(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bind: Binding = "position",
    *,
    multiline: bool = False,
) -> DataFrame:
    """Return ``LINE_COLUMNS`` plus the columns of ``scan_csv``, for jobs that write back a subset of the records.

    Lines are preserved byte for byte, and header rows have null data columns. With ``multiline``, the parser does
    not expose a record's source lines, so records and headers are re-serialized using only the fields of ``schema``.
    """
    if multiline:
        first_split = lit([0, 0]).alias("split")
        serialized_line = concat_ws(
            ",", *(quote_field(col(name)) for name in schema.names)
        ).alias("line_text")
        records = scan_csv(spark, path, schema, bind, multiline=True)
        records = records.select(
            "*",
            first_split,
            monotonically_increasing_id().alias("line_id"),
            serialized_line,
        )
        header = lit(",".join(schema.names))
        headers = _extract_headers(scan_lines(spark, path)).select(
            "source_file", first_split, lit(-1), header
        )
        return records.unionByName(
            headers.toDF(*LINE_COLUMNS), allowMissingColumns=True
        )

    line = col("line_text")
    is_header = _is_first_in_run(
        when(_in_first_split() & ~is_blank(line), col("source_file"))
    )
    fields = explode(
        array(when(~col("is_header"), split_fields(strip_trailing_cr(line))))
    )
    lines = (
        scan_verbatim(spark, path)
        .withColumn("is_header", is_header)
        .withColumn("fields", fields)
    )
    if bind == "name":
        lines = lookup_join(
            lines, _read_layouts(spark, path, schema), "source_file", "left"
        )
        columns = _named_fields(schema)
    else:
        columns = [get("fields", index) for index in range(len(schema))]
    return lines.select(*LINE_COLUMNS, *map(field_value, columns)).toDF(
        *LINE_COLUMNS, *schema.names
    )


def _read_layouts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return materialize(
        _field_positions(_extract_headers(scan_lines(spark, path)), schema),
        "csv-layouts",
    )


def _named_fields(schema: StructType) -> list[Column]:
    return [get("fields", col("positions")[index] - 1) for index in range(len(schema))]


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``. As when reading records, only the file's first split is searched."""
    candidates = lines.filter(_in_first_split() & ~is_blank(col("line_text")))
    return candidates.groupBy("source_file").agg(
        first_line()["line_text"].alias("header")
    )


def _multiline_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return reader options that preserve line breaks inside quoted fields.

    This requires an explicit line separator, which is inferred from the headers. If LF and CRLF files
    are mixed, the parser detects it per file and normalizes quoted CRLFs in CRLF files to LF.
    """
    line_ending = when(col("header").endswith("\r"), "\r\n").otherwise("\n")
    line_endings = (
        _extract_headers(scan_lines(spark, path))
        .agg(collect_set(line_ending))
        .first()[0]
    )
    return {
        "multiLine": "true",
        **({"lineSep": line_endings[0]} if len(line_endings) == 1 else {}),
    }


def _field_positions(headers: DataFrame, schema: StructType) -> DataFrame:
    """Return the 1-based position of each ``schema`` column in each file's header, or 0 if it is missing."""
    positions = array(
        *(array_position("names", name.lower()).cast("int") for name in schema.names)
    )
    parsed_headers = headers.withColumn("names", parse_header(col("header")))
    return parsed_headers.select("source_file", positions.alias("positions"))
