"""Read folders of CSV files whose quoted fields may contain commas, escaped quotes and newlines.

Outside quotes, a record ends at LF, CRLF or CR, and empty lines are skipped. The first record of
each file is its header. All fields are read as strings; empty and missing fields are null and
extra fields are dropped. Every record also has these columns:

``source_file``
    the path of the file it was read from
``malformed_text``
    the raw record if it has more or fewer fields than expected, otherwise null

Spark's multi-line reader assumes that a file's first line ending is used throughout, and reads
each file in a single task. Files are therefore read as text, whole or in chunks. Regardless of
file size, the same regex extracts the records and ``from_csv`` parses their fields.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    desc,
    expr,
    from_csv,
    inline,
    lit,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from reeltally.functions.columns import quoted
from reeltally.sources.csv_splits import reassemble_records
from reeltally.sources.listing import SOURCE_FILE, Paths, limit_listing_parallelism
from reeltally.sources.tables import MOVIE_COLUMNS

MALFORMED_TEXT_COLUMN = "malformed_text"

# Up to this file size, a single task is faster than resolving record boundaries across splits.
WHOLE_FILE_BYTES = 32 * 2**20
# Each distinct header adds a branch to the query plan, so inputs with more are rejected.
MAX_HEADERS = 256
# Spark's CSV parser rejects records with more fields than this.
_MAX_PARSER_FIELDS = 20_480
# Matches compressed files, whose size on disk does not indicate their uncompressed size.
_COMPRESSED_SUFFIX_PATTERN = r"[.](gz|gzip|bz2|zst|zstd|snappy|lz4|deflate)\z"
_QUOTE = '"'


@dataclass(frozen=True)
class Layout:
    """Column names, and the character that escapes a quote or itself inside quoted fields.

    Fields are mapped by position, unless ``headers`` maps each raw header to its column names.
    """

    columns: Sequence[str] = MOVIE_COLUMNS
    escape: str = _QUOTE
    headers: Mapping[str, Sequence[str]] | None = None

    @classmethod
    def from_header(
        cls, spark: SparkSession, path: Paths, escape: str = _QUOTE
    ) -> Layout:
        """Infer a layout that maps each file's fields by that file's header.

        The columns are the union across all files, with those of the most common header first.
        Unnamed fields and case-insensitive duplicates of an earlier field are dropped.
        """
        first_chunks = _read_record_chunks(
            spark, path, escape, WHOLE_FILE_BYTES
        ).filter("opens_file")
        header_counts = (
            first_chunks.groupBy(_extract_header(escape).alias("header"))
            .count()
            .filter("header != ''")
        )
        raw_fields = regexp_extract_all(
            expr("',' || header"), lit(f",({_field_pattern(escape)})")
        )
        names = transform(
            raw_fields,
            lambda field: from_csv(field, "f string", _parser_options(escape))["f"],
        )
        header_rows = header_counts.orderBy(desc("count"), "header").select(
            "header", names
        )
        header_rows = header_rows.take(MAX_HEADERS + 1)
        if len(header_rows) > MAX_HEADERS:
            raise ValueError(f"{path} has more than {MAX_HEADERS} different headers")
        canonical_names: dict[str, str] = {}
        headers = {
            header: [
                name and canonical_names.setdefault(name.lower(), name)
                for name in names
            ]
            for header, names in header_rows
        }
        return cls(tuple(canonical_names.values()), escape, headers)

    def for_files(self, spark: SparkSession, path: Paths) -> Layout:
        """Return a layout with the same columns for files that may have new headers."""
        if self.headers is None:
            return self
        return replace(self, headers=self.from_header(spark, path, self.escape).headers)

    def including(self, columns: Sequence[str]) -> Layout:
        """Extend a header-based layout with these columns, which are null where missing."""
        existing = {name.lower() for name in self.columns}
        return replace(
            self, columns=(*self.columns, *(c for c in columns if c not in existing))
        )


STANDARD_LAYOUT = Layout()


def read_csv(
    spark: SparkSession,
    path: Paths,
    layout: Layout = STANDARD_LAYOUT,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read CSV files, or all files under a folder, from local disk or an object store.

    Files larger than ``whole_file_bytes`` are split across tasks, unless their compression codec
    is not splittable. Splitting does not affect the resulting records.
    """
    escape = layout.escape
    by_header = layout.headers is not None
    record_pattern = (
        rf"(?=[^\r\n]){_field_pattern(escape)}(?:,{_field_pattern(escape)})*+"
    )
    exploded = posexplode(regexp_extract_all("text", lit(record_pattern), 0)).alias(
        "number", "record"
    )
    chunks = _read_record_chunks(spark, path, escape, whole_file_bytes, by_header)
    records = chunks.select("file", "header", "opens_file", exploded)
    return _parse_records(records.filter("number > 0 OR NOT opens_file"), layout)


def is_malformed() -> Column:
    """Return a predicate for records with more or fewer fields than expected."""
    return col(MALFORMED_TEXT_COLUMN).isNotNull()


def _field_pattern(escape: str) -> str:
    """Build the regex for one field. Only a leading quote starts quoting; stray quotes are literal."""
    escaped = '""' if escape == _QUOTE else f"{re.escape(escape)}(?s:.)?+"
    return rf'(?:"(?:[^"{re.escape(escape)}]++|{escaped})*+"?+)?+[^,\r\n]*+'


def _extract_header(escape: str) -> Column:
    return regexp_extract(
        "text",
        rf"\A[\r\n]*+({_field_pattern(escape)}(?:,{_field_pattern(escape)})*+)",
        1,
    )


def _parser_options(escape: str) -> dict[str, str]:
    return {
        "escape": escape,
        # Defaults to NUL, which makes the parser drop a NUL character that precedes a quote.
        "charToEscapeQuoteEscaping": escape,
        "lineSep": "\n",
        "columnNameOfCorruptRecord": "corrupt",
    }


def _read_record_chunks(
    spark: SparkSession,
    path: Paths,
    escape: str,
    whole_file_bytes: int,
    by_header: bool = False,
) -> DataFrame:
    """Read each ``file`` as ``text`` chunks of complete records, optionally with its ``header``."""
    file = col("_metadata.file_path")
    header = _extract_header(escape) if by_header else lit("")
    is_large = (col("_metadata.file_size") > whole_file_bytes) | file.rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    with limit_listing_parallelism(spark):
        files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        text = expr(
            "if(startswith(value, '\ufeff'), substring(value, 2), value) AS text"
        )
        small_files = files.filter(~is_large).select(file.alias("file"), text)
        small_files = small_files.withColumns(
            {"opens_file": lit(True), "header": header}
        )
        # Spark pushes this filter down to the file listing, so no files are opened.
        if files.filter(is_large).rdd.getNumPartitions() == 0:
            return small_files
        lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
            is_large
        )
    large_file_chunks = reassemble_records(lines, escape)
    if not by_header:
        return small_files.unionByName(large_file_chunks.withColumn("header", header))
    # Safe to broadcast: one row per large file, so no more rows than Spark's own file index.
    headers = large_file_chunks.filter("opens_file").select(
        "file", header.alias("header")
    )
    return small_files.unionByName(large_file_chunks.join(broadcast(headers), "file"))


def _parse_records(records: DataFrame, layout: Layout) -> DataFrame:
    field_pattern = _field_pattern(layout.escape)
    record = col("record")
    # A record can only have a trailing newline if it has an unclosed quote.
    text = expr(r"if(endswith(record, '\n'), rtrim('\n', record), record)")
    # from_csv treats U+FFFF as the end of a record, so substitute a placeholder while parsing.
    placeholder = uuid.uuid4().hex

    def parse_fields(names: Sequence[str]) -> Column:
        """Parse the record into the layout's column order, plus the corrupt-record field."""
        truncated = regexp_extract(
            text, rf"\A{field_pattern}(?:,{field_pattern}){{0,{len(names)}}}+", 0
        )
        bounded = when(octet_length(record) < _MAX_PARSER_FIELDS, text).otherwise(
            truncated
        )
        schema = "".join(f"f{i} string, " for i in range(len(names))) + "corrupt string"
        sanitized = F.replace(bounded, lit("\uffff"), lit(placeholder))
        parsed = from_csv(sanitized, schema, _parser_options(layout.escape))
        if list(names) == list(layout.columns):
            return array(parsed)
        return transform(
            array(parsed), lambda row: _align_fields(row, names, layout.columns)
        )

    if layout.headers is None:
        parsed = parse_fields(layout.columns)
    else:
        unknown_header_error = raise_error(
            concat(lit("the header is not in the layout: "), "file")
        )
        parsed = when(lit(False), parse_fields(layout.columns))
        for header, names in layout.headers.items():
            parsed = parsed.when(col("header") == header, parse_fields(names))
        parsed = parsed.otherwise(unknown_header_error)
    return records.select("file", text.alias("text"), inline(parsed)).selectExpr(
        f"file AS {SOURCE_FILE}",
        *(
            f"replace(f{i}, '{placeholder}', '\uffff') AS {quoted(name)}"
            for i, name in enumerate(layout.columns)
        ),
        f"if(corrupt IS NULL, NULL, text) AS {MALFORMED_TEXT_COLUMN}",
    )


def _align_fields(
    parsed: Column, names: Sequence[str], columns: Sequence[str]
) -> Column:
    null_string = lit(None).cast("string")
    fields = (
        parsed[f"f{names.index(name)}"] if name in names else null_string
        for name in columns
    )
    aliased = (field.alias(f"f{i}") for i, field in enumerate(fields))
    return struct(*aliased, parsed["corrupt"].alias("corrupt"))
