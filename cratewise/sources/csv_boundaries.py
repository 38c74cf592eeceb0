"""Split CSV files with multiline values into numbered records. Field parsing is left to Spark.

Spark's CSV source doesn't number records, and reads a multiline file in a single task. Here a small file is split into
records by the task that reads it, without a shuffle. A large file is read as lines by any number of tasks. A line starts
either inside or outside a quoted value, so each piece of the file is evaluated for both states, and one row per piece
then resolves which applies. Both paths agree, since in both a quote opens a value only at the start of a field.

The result has the ``text`` of each record with its ``record_no``, 0 for the header, and its ``file``'s ``count`` of
records. Empty lines are skipped, and a final record that is truncated inside quotes has a NULL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import flag
from cratewise.workspace import materialize

PIECE_LINES_SETTING = "spark.cratewise.csvPieceLines"
DEFAULT_PIECE_LINES = 20_000

_QUOTED = '(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:"{_QUOTED}"|(?!"))[^,]*+,)*+"{_QUOTED}\z'
_UP_TO_COMMA = rf'(?:"{_QUOTED}"?+)?+[^,\n]*+'
_RECORD = rf"(?!\r?(?:\n|\z)){_UP_TO_COMMA}(?:,{_UP_TO_COMMA})*+"
_BYTE_ORDER_MARK = r"\A\xEF\xBB\xBF"
_EMPTY_LINES = ["", "\r"]
_PIECE_KEY = ["file", "block", "piece"]
_QUOTE_STATES = ("outside", "inside")


def records_from_contents(files: DataFrame) -> DataFrame:
    """Split each ``file``'s full binary ``content`` into records."""
    # Latin-1 maps every byte to a character, so invalid UTF-8 bytes pass through the regex unchanged.
    content = F.regexp_replace(F.decode("content", "ISO-8859-1"), _BYTE_ORDER_MARK, "")
    matches = files.select(
        "file", F.regexp_extract_all(content, F.lit(_RECORD), 0).alias("texts")
    )
    records = matches.selectExpr("file", "size(texts) - 1L AS count", "texts")
    # With a non-outer explode, Spark would infer a filter on the array and evaluate the regex two more times.
    records = records.selectExpr(
        "file", "count", "posexplode_outer(texts) AS (record_no, text)"
    ).dropna(subset="text")
    text = F.col("text")
    is_truncated = (F.col("record_no") == F.col("count")) & text.rlike(
        _ENDS_INSIDE_QUOTES
    )
    return records.withColumn(
        "text", F.when(~is_truncated, F.encode(text, "ISO-8859-1").cast("string"))
    )


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble records from each ``file``'s ``line`` rows, ordered by ``block`` and ``line_no``."""
    line_states = materialize(_trace_quote_states(lines))
    return _assemble_records(
        lookup_join(
            line_states, materialize(_resolve_piece_states(line_states)), _PIECE_KEY
        )
    )


def _trace_quote_states(lines: DataFrame) -> DataFrame:
    """Add the quote state in which each line ``begins`` and ``ends``, and its piece's running count of ``records``.

    The state is 0 outside quotes and 1 inside. Each column has two variants, suffixed ``_outside`` and
    ``_inside``, one for each possible start state of the piece.
    """
    lines_per_piece = int(
        lines.sparkSession.conf.get(PIECE_LINES_SETTING, str(DEFAULT_PIECE_LINES))
    )
    pieces = lines.withColumn(
        "piece", F.expr(f"line_no DIV {lines_per_piece}")
    ).repartition(*_PIECE_KEY)
    piece_window = Window.partitionBy(*_PIECE_KEY).orderBy("line_no")
    line, state_columns = F.col("line"), {}
    transitions = {
        f"move_{name}": F.when(
            line.contains('"'), flag(text.rlike(_ENDS_INSIDE_QUOTES))
        ).otherwise(state)
        for state, (name, text) in enumerate(
            zip(_QUOTE_STATES, (line, F.concat(F.lit('"'), line)))
        )
    }
    with_start_states = _with_start_state(
        pieces.withColumns(transitions), "move", piece_window
    )
    for name in _QUOTE_STATES:
        starts_record = (F.col(f"begins_{name}") == 0) & ~line.isin(_EMPTY_LINES)
        state_columns[f"records_{name}"] = F.count_if(starts_record).over(
            piece_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        state_columns[f"ends_{name}"] = _select_by_state(f"begins_{name}", "move")
    state_columns["is_last"] = F.lead("line_no").over(piece_window).isNull()
    return with_start_states.withColumns(state_columns).drop(*transitions)


def _resolve_piece_states(line_states: DataFrame) -> DataFrame:
    """Return each piece's actual start ``state``, the number of records ``before`` it, and its file's ``count``.

    The windows contain one row per piece, which is only a few hundred thousand rows even for a terabyte.
    """
    file_window = Window.partitionBy("file").orderBy("block", "piece")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved = _with_start_state(
        line_states.filter("is_last"), "ends", file_window
    ).withColumn("state", F.col("begins_outside"))
    record_count = _select_by_state("state", "records")
    return resolved.select(
        *_PIECE_KEY,
        "state",
        (F.sum(record_count).over(file_window) - record_count).alias("before"),
        F.greatest(F.sum(record_count).over(full_file_window) - 1, F.lit(0)).alias(
            "count"
        ),
        (F.last(_select_by_state("state", "ends")).over(full_file_window) == 1).alias(
            "is_cut_off"
        ),
    )


def _with_start_state(
    df: DataFrame, transition_prefix: str, window: WindowSpec
) -> DataFrame:
    """Set ``begins`` to the state after all preceding rows' transitions, each of which sets, keeps or flips it."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside, from_inside = (
        F.col(f"{transition_prefix}_{name}") for name in _QUOTE_STATES
    )
    flips = F.col("flips")
    last_set = F.last(
        F.when(from_outside == from_inside, from_outside + flips), ignorenulls=True
    ).over(preceding_window)
    with_flips = df.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(preceding_window)
    )
    start_states = {
        f"begins_{name}": (F.coalesce("set", F.lit(state)) + flips) % 2
        for state, name in enumerate(_QUOTE_STATES)
    }
    return (
        with_flips.withColumn("set", last_set)
        .withColumns(start_states)
        .drop("flips", "set")
    )


def _select_by_state(state_column: str, column: str) -> Column:
    """Select the ``_outside`` or ``_inside`` variant of ``column`` based on the value of ``state_column``."""
    return F.expr(f"IF({state_column} = 0, {column}_outside, {column}_inside)")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble the ``text`` of each record, numbered from 0 for the header. A final record truncated inside quotes is
    NULL, since it may span most of its file."""
    start_state, end_state, running_count = (
        _select_by_state("state", name) for name in ("begins", "ends", "records")
    )
    record_lines = lines.filter((start_state == 1) | ~F.col("line").isin(_EMPTY_LINES))
    record_lines = record_lines.withColumns(
        {
            "record_no": F.col("before") + running_count - 1,
            "is_whole": start_state + end_state == 0,
        }
    )
    line_struct = F.when(
        F.expr("NOT is_cut_off OR record_no < count"),
        F.struct("block", "line_no", "line"),
    )
    record_text = F.nullif(
        F.array_join(F.sort_array(F.collect_list(line_struct))["line"], "\n"), F.lit("")
    )
    multiline_records = (
        record_lines.filter("NOT is_whole")
        .groupBy("file", "count", "record_no")
        .agg(record_text)
    )
    return (
        record_lines.filter("is_whole")
        .selectExpr("file", "count", "record_no", "line AS text")
        .union(multiline_records)
    )
