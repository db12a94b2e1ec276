"""CSV parsing and validation for feed files. Each file loads completely or not at all.

The first line is always skipped as a header, and empty lines are ignored. Lines end in LF or CRLF.
A double-quoted field may contain commas, line breaks and doubled quotes. A file is malformed if it
has an unclosed quote or a record with the wrong number of fields.

Spark's CSV reader silently consumes the rest of a file after an unclosed quote, and cannot split a
file with multiline fields. Records are therefore delimited and validated here, and then parsed by
``from_csv``.

A scan returns rows of ``source_file`` and ``landed_at`` with a ``record``, a validation result, or
both. Only well-formed files have records. One row per file holds its validation result: the
``record_count``, which is 0 for a malformed file, and the ``problem``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.operators.ordered import GREATEST, Ordering
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize
from quayflow.session import built_once

# Field values that are parsed as null, whether quoted or not.
NULL_TOKENS = ("NULL", "null", "")

OPEN_QUOTE = "OPEN_QUOTE"
WRONG_FIELD_COUNT = "WRONG_FIELD_COUNT"

_FIELD_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "lineSep": "\n"}
_RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?+)++'
_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+")*+'


def parse_records(
    scan_df: DataFrame,
    columns: Sequence[str],
    null_tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Parse each ``record`` by position and add its fields as the string ``columns``."""
    parsed, fields = _build_parse_expressions(tuple(columns), null_tokens)
    return scan_df.select("*", parsed).select("*", *fields).drop("fields")


@built_once
def _build_parse_expressions(
    columns: tuple[str, ...], null_tokens: tuple[str, ...]
) -> tuple[Column, list[Column]]:
    schema = ", ".join(f"`{name}` string" for name in columns)
    raw_fields = {name: F.col("fields")[name] for name in columns}
    fields = [
        F.when(~col.isin(*null_tokens), col).alias(name)
        for name, col in raw_fields.items()
    ]
    return F.from_csv("record", schema, _FIELD_OPTIONS).alias("fields"), fields


def scan_texts(df: DataFrame, width: int) -> DataFrame:
    """Scan whole files, given one per row in the ``text`` column, without a shuffle."""
    metadata_columns = [name for name in df.columns if name != "text"]
    for projection in _build_text_scan_projections(width):
        df = df.select(*metadata_columns, *projection)
    return df


@built_once
def _build_text_scan_projections(width: int) -> list[list[Column]]:
    body = F.regexp_replace("text", r"\A[^\n]*+", "")
    records = F.col("records")
    has_open_quote = _quote_count(F.try_element_at(records, F.lit(-1))) % 2 == 1
    field_counts_match = F.forall(
        records, lambda record: _has_field_count(record, width)
    )
    problem = F.when(has_open_quote, OPEN_QUOTE).when(
        ~field_counts_match, WRONG_FIELD_COUNT
    )
    loadable = F.when(F.isnull("problem"), records)
    is_first = F.zeroifnull("place") == 0
    return [
        [F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0).alias("records")],
        [records, problem.alias("problem")],
        [
            loadable.alias("records"),
            F.col("problem"),
            F.array_size(loadable).alias("count"),
        ],
        [
            F.posexplode_outer(records).alias("place", "record"),
            F.col("problem"),
            F.col("count"),
        ],
        [
            F.col("record"),
            F.when(is_first, F.zeroifnull("count")).alias("record_count"),
            F.col("problem"),
        ],
    ]


def scan_lines(lines: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return records and validation results for files given as blocks of ordered ``line`` rows.

    A line continues a record if an odd number of quotes precede it in the file. That number is
    the running count within its block plus the totals of the preceding blocks, so no task needs
    more than one block.
    """
    annotated_lines = lines.withColumns(
        {
            "read_order": F.monotonically_increasing_id(),
            "quotes": _quote_count(F.col("line")),
        }
    )
    blocks = materialize(_summarize_blocks(annotated_lines))
    records = materialize(_extract_block_records(annotated_lines, blocks))

    file_stats = records.groupBy("source_file").agg(
        F.count("*").alias("record_count"),
        F.bool_and(_has_field_count(F.col("record"), width)).alias("fits"),
    )
    problem = F.when(F.col("left_open"), OPEN_QUOTE).when(
        ~F.col("fits"), WRONG_FIELD_COUNT
    )
    loaded_count = F.zeroifnull(F.when(problem.isNull(), F.col("record_count")))
    validation_results = materialize(
        blocks.filter(F.col("block_start") == 0)
        .join(file_stats, "source_file", "left")
        .select(
            "source_file", loaded_count.alias("record_count"), problem.alias("problem")
        )
    )
    malformed = validation_results.filter(F.col("problem").isNotNull())
    return (
        skew_aware_lookup(records, malformed, ["source_file"], "left_anti"),
        validation_results,
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Compute the file-level context needed to parse each block independently.

    This is the number of preceding quotes and whether the file has an unclosed quote (both ignoring
    the header), and the block's last line number if that line ends the file without a line break.
    """
    first_line_quotes = F.when(
        F.col("block_start") == 0, F.min_by("quotes", "read_order")
    )
    by_file = Window.partitionBy("source_file")
    running = by_file.orderBy("block_start")
    header_quotes = F.max("in_header").over(by_file)
    # Byte counts assume one LF per line, so they exceed the file size if the final LF is missing.
    missing_final_lf = F.sum("bytes").over(by_file) > F.col("file_size")
    is_last_block = F.col("block_start") == F.max("block_start").over(by_file)
    return (
        lines.groupBy("source_file", "file_size", "block_start")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
            F.sum("quotes").alias("quotes"),
            first_line_quotes.alias("in_header"),
        )
        .select(
            "source_file",
            "block_start",
            (F.sum("quotes").over(running) - F.col("quotes") - header_quotes).alias(
                "quotes_before"
            ),
            ((F.sum("quotes").over(by_file) - header_quotes) % 2 == 1).alias(
                "left_open"
            ),
            F.when(is_last_block & missing_final_lf, F.col("lines")).alias(
                "unended_line"
            ),
        )
    )


def _extract_block_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Extract the records of all files that have no unclosed quote."""
    block_keys = ["source_file", "block_start"]
    # The IDs are only used to sort lines within a block, and that order is stable across reads.
    by_block = Window.partitionBy(*block_keys).orderBy("read_order")
    cumulative_quotes = F.col("quotes_before") + F.sum("quotes").over(by_block)
    ends_in_line_break = F.col("ends_record") & ~F.col("line_no").eqNullSafe(
        F.col("unended_line")
    )
    without_cr = F.regexp_replace("line", r"\r\z", "")
    body = (
        lines.join(blocks.filter(~F.col("left_open")), block_keys)
        .withColumn("line_no", F.row_number().over(by_block))
        .withColumn("ends_record", cumulative_quotes % 2 == 0)
        .withColumn("starts_record", (cumulative_quotes - F.col("quotes")) % 2 == 0)
        .filter((F.col("block_start") > 0) | (F.col("line_no") > 1))
        .withColumn(
            "line", F.when(ends_in_line_break, without_cr).otherwise(F.col("line"))
        )
    )
    is_single_line = F.col("starts_record") & F.col("ends_record")
    return (
        body.filter(is_single_line)
        .select("source_file", "landed_at", F.col("line").alias("record"))
        .unionByName(_merge_multiline_records(body.filter(~is_single_line)))
        .filter(F.col("record") != "")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records, including those that span block boundaries."""
    position = F.struct("block_start", "line_no")
    start = F.when(F.col("starts_record"), position)
    line_order = Ordering(
        ["source_file"], ["block_start", "line_no"], piece=F.col("block_start")
    )
    sorted_lines = F.array_sort(
        F.collect_list(F.struct(position.alias("place"), "line"))
    )
    return (
        line_order.fold_earlier(lines, "earlier_start", GREATEST, start)
        .groupBy(
            "source_file",
            "landed_at",
            F.coalesce(start, "earlier_start").alias("start"),
        )
        .agg(F.array_join(sorted_lines["line"], "\n").alias("record"))
        .drop("start")
    )


def _quote_count(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))


def _has_field_count(record: Column, width: int) -> Column:
    return record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{width - 1}}}\z")
