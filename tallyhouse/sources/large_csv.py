"""Distributed record splitting for CSV files that are too large for a single task.

A reader starting mid-file can't tell whether it is inside a quoted field. Each line, and then each split, is therefore
evaluated for both initial quote states: ``from_outside`` and ``from_inside`` indicate whether it ends inside a quoted
field in each case. A window over the splits then resolves each split's actual initial state.

The grammar matches the whole-file parser: a quote opens a field only at the start of the field, and only if it has a
matching closing quote.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.session import materialize

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_CLOSING_QUOTE_PATTERN = r'\A(?:[^"]++|"")*+"'


def read_headers_and_records(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the headers (``_header_record``) and data records (``_record``, increasing ``_line_no``) by ``path``.

    Only splits that contain multiline records are shuffled.
    """
    line = F.col("value")
    has_quote = line.contains('"')
    lines = materialize(
        spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            line.alias("line"),
            (has_quote & line.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("from_outside"),
            (
                ~has_quote | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN)
            ).alias("from_inside"),
            (has_quote & line.rlike(_CLOSING_QUOTE_PATTERN)).alias("could_close"),
        )
    )
    splits = materialize(_describe_splits(lines))
    numbered_lines = lines.join(
        broadcast_if_small(splits), ["path", "split"]
    ).withColumn("_line_no", F.expr("base + id"))
    records = (
        numbered_lines.filter("one_line_each")
        .select("path", "header_line_no", "_line_no", "line")
        .union(
            materialize(
                _merge_multiline_records(numbered_lines.filter("NOT one_line_each"))
            )
        )
        .withColumn(
            "_record",
            F.left(
                "line", F.length("line") - F.endswith("line", F.lit("\r")).cast("int")
            ),
        )
    )
    return (
        materialize(
            records.filter("_line_no = header_line_no").selectExpr(
                "path", "_record AS _header_record"
            )
        ),
        records.filter("_line_no > header_line_no AND _record != ''").select(
            "path", "_line_no", "_record"
        ),
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, its file's header position and its line number offset (``base``).

    A line number is twice the split's byte offset plus the line's index in the split, giving a file-wide ordering.
    """

    def compute_end_state(starts_inside: bool) -> Column:
        def update_state(state: Column, line: Column) -> Column:
            in_quotes = F.when(state.inside, line.from_inside).otherwise(
                line.from_outside
            )
            opening_line_id = F.when(in_quotes & ~state.inside, line.id).otherwise(
                state.opened
            )
            return F.struct(in_quotes.alias("inside"), opening_line_id.alias("opened"))

        initial_state = F.struct(
            F.lit(starts_inside).alias("inside"),
            F.lit(None).cast("bigint").alias("opened"),
        )
        return F.aggregate("turns", initial_state, update_state)

    transition = F.when(
        F.col("from_outside") | ~F.col("from_inside"),
        F.struct("id", "from_outside", "from_inside"),
    )
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = (
        lines.groupBy("path", "split")
        .agg(
            F.expr("2 * split - min(id) AS base"),
            F.sort_array(F.collect_list(transition)).alias("turns"),
            F.expr("max(id) FILTER (WHERE could_close) AS closing"),
            F.expr(r"min(id) FILTER (WHERE line NOT IN ('', '\r')) AS opening"),
        )
        .withColumns(
            {
                "if_outside": compute_end_state(False),
                "if_inside": compute_end_state(True),
            }
        )
        .withColumns(
            {
                "from_outside": F.col("if_outside.inside"),
                "from_inside": F.col("if_inside.inside"),
            }
        )
    )
    last_opening_line_no = F.expr(
        "base + if(starts_inside, if_inside.opened, if_outside.opened)"
    )
    return _with_start_states(splits, preceding_window, F.lit(False)).select(
        "path",
        "split",
        "base",
        F.col("starts_inside").alias("split_starts_inside"),
        F.expr("size(turns) = 0 AND NOT starts_inside AS one_line_each"),
        F.max(last_opening_line_no).over(preceding_window).alias("opened_before"),
        F.max(F.expr("base + closing")).over(file_window).alias("last_closing"),
        F.min(F.expr("base + opening")).over(file_window).alias("header_line_no"),
    )


def _with_start_states(
    df: DataFrame, preceding_window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``starts_inside``, the quote state at the start of each line or split.

    Takes the end state of the last preceding row that ends the same way from either start state (or ``initial_state``
    if there is none), and inverts it once for each row since then that toggles the state.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    known_state = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("swapped")),
        ignorenulls=True,
    ).over(preceding_window)
    parity_df = df.withColumn(
        "swapped",
        F.count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1,
    )
    return parity_df.withColumn(
        "starts_inside", F.coalesce(known_state, initial_state) != F.col("swapped")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records by appending lines that start inside a quoted field to the record's first line."""
    preceding_window = (
        Window.partitionBy("path", "split")
        .orderBy("_line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.expr("starts_inside AND _line_no <= last_closing")
    record_start = F.coalesce(
        F.max(F.when(~F.col("starts_inside"), F.col("_line_no"))).over(
            preceding_window
        ),
        "opened_before",
    )
    return (
        _with_start_states(lines, preceding_window, F.col("split_starts_inside"))
        .withColumn(
            "start", F.when(is_continuation, record_start).otherwise(F.col("_line_no"))
        )
        .groupBy("path", "header_line_no", "start")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("_line_no", "line")))["line"], "\n"
            )
        )
    )
