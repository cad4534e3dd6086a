"""Detect CSV record boundaries across file splits that are read in parallel.

A line starts either inside or outside a quoted field, and its text determines the ending quote
state for each case. Composing these transitions over the lines of a split, then over the splits
of a file, gives each line's actual starting state without any task reading a whole file. This
requires a shuffle, which is skipped for files with no multiline fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketlens.functions.columns import zero_if_null
from marketlens.session import broadcast_if_small

# Only a leading quote opens a quoted field. Any other quote, as in 5" screen, is a literal.
_OPEN_FIELD = '"(?:[^"]++|"")*+'
_ENDS_IN_OPEN_FIELD = rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'

_SPLIT_KEYS = ["file", "piece"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's `text` with its `file`, split offset (`piece`) and increasing `line` ID."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )


def assemble_records(lines: DataFrame, is_header_candidate: Column) -> DataFrame:
    """Assemble `read_lines` output into record `text`, with `is_first` marking each file's first.

    A file that ends inside a quoted field raises an error. `is_header_candidate` is a predicate
    on `text` used only as an optimization: if only the first line matches, that line can be
    identified without a sort.
    """
    first_split_line = F.when(F.col("piece") == 0, F.col("line"))
    is_plain = (
        ~F.bool_or(_opens_quoted_field())
        & (F.count_if(is_header_candidate) == 1)
        & F.min_by(is_header_candidate, first_split_line).eqNullSafe(True)
    )
    files = lines.groupBy("file").agg(is_plain.alias("is_plain"))
    slow_path_files = broadcast_if_small(files.filter(~F.col("is_plain")))
    # Avoid an anti join: Spark would push `is_first` checks below it, onto slow-path files' lines.
    is_fast_path = F.col("is_plain").isNull()
    fast_path_records = (
        lines.join(slow_path_files, "file", "left")
        .filter(is_fast_path)
        .select((is_fast_path & is_header_candidate).alias("is_first"), "text")
    )
    if slow_path_files.isEmpty():
        return fast_path_records
    return fast_path_records.union(
        _merge_multiline_records(lines.join(slow_path_files, "file", "left_semi"))
    )


def _opens_quoted_field() -> Column:
    """Return whether a line that starts outside a quoted field ends inside one."""
    return F.col("text").contains('"') & F.col("text").rlike(_ENDS_IN_OPEN_FIELD)


def _stays_in_quoted_field() -> Column:
    """Whether a line that begins inside a quoted field ends inside one."""
    return ~F.col("text").contains('"') | F.concat(F.lit('"'), "text").rlike(
        _ENDS_IN_OPEN_FIELD
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    transitions = {
        "opens": _opens_quoted_field(),
        "stays_open": _stays_in_quoted_field(),
    }
    lines = _with_prefix_quote_state(
        lines.repartition(*_SPLIT_KEYS).withColumns(transitions), split_window
    )

    entered_open = F.col("entered_open")
    records_started = F.count_if(~_starts_in_quotes(entered_open)).over(
        _cumulative_window(split_window, 0)
    )
    numbered_lines = lines.join(
        _compute_split_start_states(lines), _SPLIT_KEYS
    ).withColumn("record", F.col("records_before") + records_started)
    is_multiline = _starts_in_quotes(entered_open) | _ends_in_quotes(entered_open)
    # Raise in one branch only: if two stages fail, Spark's combined error hides the cause.
    unclosed_quote_error = F.raise_error(
        F.concat("file", F.lit(" ends inside a quoted field"))
    )
    text = (
        F.when(F.col("is_cut_off"), unclosed_quote_error)
        .otherwise(F.col("text"))
        .alias("text")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("piece", "line", text)))
    multiline_records = (
        numbered_lines.filter(is_multiline)
        .groupBy("file", "record")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    )
    records = (
        numbered_lines.filter(~is_multiline)
        .select("record", "text")
        .union(multiline_records.drop("file"))
    )
    return records.select((F.col("record") == 1).alias("is_first"), "text")


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (`entered_open`) and record offset (`records_before`).

    `is_cut_off` flags a file's last split if it ends inside a quoted field.
    """
    outside_quotes = F.lit(False)
    inside_quotes = F.lit(True)
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        F.max_by(_ends_in_quotes(outside_quotes), "line").alias("opens"),
        F.max_by(_ends_in_quotes(inside_quotes), "line").alias("stays_open"),
        F.count_if(~_starts_in_quotes(outside_quotes)).alias("records_if_closed"),
        F.count_if(~_starts_in_quotes(inside_quotes)).alias("records_if_open"),
    )
    file_window = Window.partitionBy("file").orderBy("piece")
    entered_open = _starts_in_quotes(outside_quotes)
    record_count = F.when(entered_open, F.col("records_if_open")).otherwise(
        F.col("records_if_closed")
    )
    is_truncated = F.lead("piece").over(file_window).isNull() & _ends_in_quotes(
        outside_quotes
    )
    return _with_prefix_quote_state(splits, file_window).select(
        *_SPLIT_KEYS,
        entered_open.alias("entered_open"),
        is_truncated.alias("is_cut_off"),
        zero_if_null(
            F.sum(record_count).over(_cumulative_window(file_window, -1))
        ).alias("records_before"),
    )


def _with_prefix_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the cumulative effect of the preceding rows in `window` on the quote state.

    Each row preserves, toggles or resets the state, depending on `opens` and `stays_open`. The
    preceding rows therefore reduce to a base state (`forced`, or the initial state if null) and
    whether that state is inverted (`flipped`).
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggles_state = opens & ~stays_open
    df = df.withColumn(
        "flipped",
        F.count_if(toggles_state).over(_cumulative_window(window, 0)) % 2 == 1,
    )
    base_state = F.when(opens == stays_open, opens != F.col("flipped"))
    df = df.withColumn(
        "forced",
        F.last(base_state, ignorenulls=True).over(_cumulative_window(window, -1)),
    )
    return df.withColumn("flipped", F.col("flipped") != toggles_state)


def _starts_in_quotes(initial_state: Column) -> Column:
    return F.coalesce("forced", initial_state) != F.col("flipped")


def _ends_in_quotes(initial_state: Column) -> Column:
    return F.when(_starts_in_quotes(initial_state), F.col("stays_open")).otherwise(
        F.col("opens")
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
