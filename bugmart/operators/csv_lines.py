"""Reassemble CSV records after Spark has split a file into lines.

Quoted fields can contain line breaks, so Spark normally reads such a file in a single task. Here
each block is read by a separate task. A task cannot know whether its block starts inside a quoted
field, so it tracks both possible quote states. The actual state is then resolved from the end
states of the preceding blocks. Only lines that belong to multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from bugmart.operators.lookup import lookup
from bugmart.schema import to_ddl
from bugmart.storage import Materializer, materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A quote opens a field only at its start; anywhere else it is an ordinary character.
ENDS_INSIDE_QUOTES = rf'\A(?:(?:"{QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT}\z'

_FILE_KEY = ("file_name", "fetched_at")
_QUOTE_STATE_SCHEMA = (
    "struct<starts_inside boolean, ends_inside boolean, records_before long>"
)


def reassemble_records(
    lines_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the ``text`` of every record and empty line, with an ``is_header`` flag.

    ``lines_df`` is a scan with ``file_name``, ``fetched_at``, ``block`` and ``line``. Records are
    never truncated. An unclosed quote produces a single row with null text in place of that
    record and the rest of its file.
    """
    states_df = materializer(_track_quote_states(lines_df))
    resolved_df = (
        lookup(
            states_df,
            materializer(_resolve_block_start_states(states_df)),
            "file_name",
            "block",
        )
        .withColumn("place", expr("IF(begins_inside, if_inside, if_outside)"))
        .selectExpr(
            *_FILE_KEY,
            "block",
            "line_no",
            "line",
            "line_no <=> header_no AS is_header",
            "place.starts_inside OR place.ends_inside AS is_part",
            "place.starts_inside",
            "earlier_records + place.records_before AS record_no",
            "earlier_records + place.records_before = file_records AS is_unclosed",
        )
    )
    unclosed_df = resolved_df.where("is_unclosed AND NOT starts_inside").withColumn(
        "line", lit(None)
    )
    line_without_cr = expr(
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return (
        resolved_df.where("NOT is_part")
        .union(unclosed_df)
        .select(*_FILE_KEY, "is_header", "line")
        .union(_concat_record_lines(resolved_df.where("is_part AND NOT is_unclosed")))
        .select(*_FILE_KEY, "is_header", line_without_cr.alias("text"))
    )


def _track_quote_states(lines_df: DataFrame) -> DataFrame:
    """Number each task's lines and compute their quote states for both block start states.

    ``if_outside`` assumes the block starts outside quotes, and ``if_inside`` assumes the opposite.
    """

    # The lines are already in order, but a window would shuffle them all for these running values.
    def track_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_key = None
        for chunk in (chunk for batch in batches for chunk in split_by_block(batch)):
            if block_key != (
                block_key := (chunk["file_name"][0].as_py(), chunk["block"][0].as_py())
            ):
                states = {"if_outside": (False, 0), "if_inside": (True, 0)}
            opens, stays_open = (
                np.asarray(chunk[name]) for name in ("opens", "stays_open")
            )
            for case, (in_quotes, offset) in states.items():
                ends = compute_end_states(opens, stays_open, in_quotes)
                counts = offset + np.cumsum(~ends)
                fields = [
                    np.append(in_quotes, ends[:-1]),
                    ends,
                    np.append(offset, counts[:-1]),
                ]
                names = ["starts_inside", "ends_inside", "records_before"]
                chunk = chunk.append_column(
                    case, pa.StructArray.from_arrays(fields, names)
                )
                states[case] = ends[-1], counts[-1]
            yield chunk

    def split_by_block(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        keys = [batch["file_name"].dictionary_encode().indices, batch["block"]]
        starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        return [batch[start:end] for start, end in pairwise([*starts, len(batch)])]

    def compute_end_states(
        opens: np.ndarray, stays_open: np.ndarray, initial: bool
    ) -> np.ndarray:
        """Return whether each line ends inside quotes.

        A line preserves the quote state, toggles it, or resets it regardless of its prior value.
        """
        flipped = np.logical_xor.accumulate(opens & ~stays_open)
        resets = opens == stays_open
        return (
            np.append(initial, (opens ^ flipped)[resets])[np.cumsum(resets)] ^ flipped
        )

    line, quote = col("line"), lit('"')
    flagged_df = lines_df.withColumns(
        {
            "opens": line.contains(quote) & line.rlike(ENDS_INSIDE_QUOTES),
            "stays_open": ~line.contains(quote)
            | concat(quote, line).rlike(ENDS_INSIDE_QUOTES),
        }
    )
    schema = f"{to_ddl(dict(flagged_df.dtypes))}, if_outside {_QUOTE_STATE_SCHEMA}, if_inside {_QUOTE_STATE_SCHEMA}"
    return flagged_df.mapInArrow(track_states, schema).selectExpr(
        "*",
        "monotonically_increasing_id() AS line_no",
        r"line IN ('', '\r') AS is_empty",
    )


def _resolve_block_start_states(states_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state, preceding record count and any header line number.

    Like a single line, a block preserves, toggles or resets the quote state.
    """
    file_window = Window.partitionBy("file_name")
    running = file_window.orderBy("block")
    blocks_df = states_df.groupBy("file_name", "block").agg(
        *(max_by(case, "line_no").alias(case) for case in ("if_outside", "if_inside")),
        expr("min(IF(is_empty, NULL, line_no)) AS first_no"),
    )
    opens = col("if_outside.ends_inside")
    stays_open = col("if_inside.ends_inside")
    last_reset = last(
        when(opens == stays_open, opens != col("flipped")), ignorenulls=True
    )
    last_line = expr("IF(begins_inside, if_inside, if_outside)")
    record_count = last_line["records_before"] + (~last_line["ends_inside"]).cast(
        "long"
    )
    return (
        blocks_df.withColumn(
            "flipped", count_if(opens & ~stays_open).over(running) % 2 == 1
        )
        .withColumn(
            "inside", coalesce(last_reset.over(running), lit(False)) != col("flipped")
        )
        .withColumn("begins_inside", lag("inside", default=False).over(running))
        .select(
            "file_name",
            "block",
            "begins_inside",
            (F.sum(record_count).over(running) - record_count).alias("earlier_records"),
            F.sum(record_count).over(file_window).alias("file_records"),
            when(count("first_no").over(running) == 1, col("first_no")).alias(
                "header_no"
            ),
        )
    )


def _concat_record_lines(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.groupBy(*_FILE_KEY, "record_no")
        .agg(
            F.max("is_header").alias("is_header"),
            sort_array(collect_list(struct("block", "line_no", "line"))).alias("parts"),
        )
        .selectExpr(*_FILE_KEY, "is_header", r"array_join(parts.line, '\n')")
    )
