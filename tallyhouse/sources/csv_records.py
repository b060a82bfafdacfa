"""Parse CSV files into records, resolving columns by name from each file's header.

Spark's CSV reader applies one column order to all files in a scan, normalizes line endings inside quotes and
can't distinguish a short record from one with empty fields. All three matter for these feeds, so records and
fields are tokenized with two regular expressions instead. This is still one pass in the JVM, with no shuffle.

Lines end in LF or CRLF, and empty lines are skipped. A quoted field may contain commas, line breaks and
doubled quotes. Backslashes are literal, as is any quote that doesn't start a field or is never closed.
Only a byte order mark is trimmed, and empty fields become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, LINEAGE_COLUMNS, Feed
from tallyhouse.functions.columns import ColumnOrName, built_once, map_lookup
from tallyhouse.operators.skew import broadcast_if_small

# All quantifiers are possessive, so matching neither backtracks nor recurses on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = (
    rf'(?:\A\uFEFF)?+([^"\r\n]*+|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?(?:\n|\z)'
)


def parse_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``files``, which must have ``content`` and file-level lineage columns, into one row per record.

    Declared columns missing from the header or from a short record are null. Values of undeclared columns
    are stored in the ``_extra_columns`` map; fields beyond the header's length are dropped.
    """
    indexed_files = _with_header(files).withColumns(_column_positions(feed))
    records = indexed_files.selectExpr(
        "*", "posexplode(slice(_records, 2, size(_records))) AS (_index, _record)"
    )
    parsed_records = records.withColumns(
        {"_fields": _fields("_record"), "_line_no": F.expr("_index + 1L")}
    )
    return parsed_records.select(*_value_columns(feed), *LINEAGE_COLUMNS)


def parse_records(headers: DataFrame, records: DataFrame, feed: Feed) -> DataFrame:
    """Parse files already split into records, like :func:`parse_files`. ``headers`` provides the file-level lineage."""
    indexed_headers = (
        headers.withColumn("_header", _parse_header("_header_record"))
        .withColumns(_column_positions(feed))
        .drop("_header_record")
    )
    parsed_records = records.join(
        broadcast_if_small(indexed_headers), "path"
    ).withColumn("_fields", _fields("_record"))
    return parsed_records.select(*_value_columns(feed), *LINEAGE_COLUMNS)


def detect_schema_drift(files: DataFrame, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Report how each file (``file_id``, ``batch_id``, ``entity``, ``content``) differs from its feed's schema."""
    schema_columns = {
        "_declared": map_lookup("entity", {feed.name: feed.columns for feed in feeds}),
        "_required": map_lookup(
            "entity",
            {feed.name: [f.name for f in feed.fields if f.required] for feed in feeds},
        ),
    }
    known_files = files.filter(F.col("entity").isin([feed.name for feed in feeds]))
    missing_columns = F.array_except("_declared", "_header")
    ragged_records = F.filter(
        "_records", lambda record: F.size(_fields(record)) != F.size("_header")
    )
    return _with_header(known_files.withColumns(schema_columns)).select(
        "file_id",
        "batch_id",
        "entity",
        F.array_join(F.array_intersect(missing_columns, "_required"), ",").alias(
            "missing_required"
        ),
        F.array_join(F.array_except(missing_columns, "_required"), ",").alias(
            "missing_optional"
        ),
        F.array_join(F.array_except("_header", "_declared"), ",").alias(
            "unknown_columns"
        ),
        (
            F.array_intersect("_header", "_declared")
            != F.array_intersect("_declared", "_header")
        ).alias("reordered"),
        F.expr("greatest(size(_records) - 1L, 0L) AS record_count"),
        F.size(ragged_records).cast("bigint").alias("ragged_records"),
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add ``_records`` (the raw text of each record, including the header) and ``_header`` (the column names)."""
    records = F.array_remove(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN)), ""
    )
    return files.withColumn("_records", records).withColumn(
        "_header", _parse_header(F.get("_records", 0))
    )


def _parse_header(header: ColumnOrName) -> Column:
    return F.coalesce(_fields(header), F.array())


def _header_index(name: Column) -> Column:
    """Return the zero-based index of ``name`` in the header, or -1 (which matches no field) if it is absent."""
    return F.array_position("_header", name).cast("int") - 1


@built_once
def _column_positions(feed: Feed) -> dict[str, Column]:
    """Build expressions for the field index of each declared and unknown column in a file."""
    declared_columns = F.lit(feed.columns)
    unknown_columns = F.array_except("_header", declared_columns)
    return {
        "_places": F.transform(declared_columns, _header_index),
        "_unknown_places": F.map_from_arrays(
            unknown_columns, F.transform(unknown_columns, _header_index)
        ),
    }


def _fields(record: ColumnOrName) -> Column:
    """Split a record into fields. Most records have no quotes and only need a plain split on commas."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(
        F.contains(record, F.lit('"')), F.transform(raw_fields, _unquote)
    ).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    quote = F.lit('"')
    unquoted = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), quote
    )
    return F.when(F.like(field, F.lit('"%"')), unquoted).otherwise(field)


def _value_at(index: Column) -> Column:
    return F.nullif(F.get("_fields", index), F.lit(""))


@built_once
def _value_columns(feed: Feed) -> tuple[Column, ...]:
    unknown_values = F.transform_values(
        "_unknown_places", lambda _, index: _value_at(index)
    )
    extra_columns = F.map_filter(unknown_values, lambda _, value: F.isnotnull(value))
    return (
        *(
            _value_at(F.get("_places", index)).alias(name)
            for index, name in enumerate(feed.columns)
        ),
        extra_columns.alias("_extra_columns"),
    )
