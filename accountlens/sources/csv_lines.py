"""Assemble CSV records from lines, so that any file can be read in parallel, even with multiline records.

The text is scanned once. Each line is parsed as if it were a complete record, as nearly all are, and materialized.
Fields are unquoted at this stage, so downstream readers do not have to. Lines with quotes also keep their raw text and
all others split losslessly, so the few lines that belong to a multiline record can be concatenated and reparsed.

Whether a line starts inside a quoted field depends on all preceding lines. However, a line can only preserve that
quote state, toggle it, or reset it to a fixed value. The state before a line is therefore the value of the last
reset combined with the parity of the toggles since. This is computed from flags alone, first within each file split
and then in the same way across splits. The ``flips`` column holds the toggles and ``settles`` holds the resets.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    is_valid_utf8,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from accountlens.errors import UnreadableSourceError
from accountlens.operators.joins import lookup_join
from accountlens.operators.sequences import scan_in_order
from accountlens.sources.positions import position
from accountlens.workspace import materialize

# Column holding any fields beyond the expected field count.
SURPLUS = "surplus"

# A quote only opens a quoted field at the start of the field; elsewhere in an unquoted field it is a literal.
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'
_DELIMITED_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
_QUOTED_PREFIX_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'
_SPLIT_KEYS = ["file", "split"]


def field_names(num_fields: int) -> list[str]:
    """Return the positional column names for a record's fields."""
    return [f"field_{index}" for index in range(num_fields)]


def field_value(field: Column) -> Column:
    """Unquote a CSV field, keeping any text after the closing quote. An empty unquoted field becomes null."""
    quoted, suffix = (
        regexp_extract(field, _QUOTED_PREFIX_PATTERN, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).when(field != "", field)


def read_records(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read non-blank records with their ``position``, ``is_header`` flag, ``num_fields`` values and surplus fields.

    LF and CRLF line endings may be mixed within a file. Invalid UTF-8 and unclosed quotes raise an error.
    """
    lines = materialize(_scan_lines(spark, path, num_fields))
    transitions = materialize(_steps(lines))
    splits = materialize(_compute_split_start_states(transitions))
    invalid_utf8_file, unclosed_quote_file, has_multiline_records = splits.agg(
        F.min(when(~col("is_utf8"), col("file"))),
        F.min(when(col("ends_open"), col("file"))),
        F.max("opens"),
    ).first()
    if invalid_utf8_file:
        raise UnreadableSourceError(
            f"{unquote(invalid_utf8_file)} at {path} is not valid UTF-8"
        )
    if unclosed_quote_file:
        raise UnreadableSourceError(
            f"A quoted field in {unquote(unclosed_quote_file)} at {path} is never closed"
        )

    line_number = col("arrival") + col("to_line")
    record_columns = ["position", "is_header", *field_names(num_fields), SURPLUS]
    numbered_lines = lookup_join(
        lines,
        splits.select(*_SPLIT_KEYS, "to_line", "header_line"),
        _SPLIT_KEYS,
        "inner",
    ).withColumns(
        {
            "position": position(col("file"), line_number),
            "is_header": line_number == col("header_line"),
        }
    )
    if not has_multiline_records:
        return numbered_lines.filter(~col("is_blank")).select(record_columns)

    fragments = materialize(_map_multiline_records(transitions, splits))
    plain_text = array_join(
        F.slice(array(*field_names(num_fields), SURPLUS), 1, col("fields_found")),
        ",",
        "",
    )
    text = concat(coalesce("quoted_text", plain_text), "line_end")
    multiline_records = (
        numbered_lines.join(fragments, "arrival")
        .groupBy("file", "record_no")
        .agg(
            F.min("position").alias("position"),
            F.max("is_header").alias("is_header"),
            array_join(
                sort_array(collect_list(struct(line_number, text.alias("text"))))[
                    "text"
                ],
                "\n",
            ).alias("value"),
        )
    )
    single_line_records = numbered_lines.filter(~col("is_blank")).join(
        fragments, "arrival", "left_anti"
    )
    return single_line_records.select(record_columns).unionByName(
        materialize(_with_fields(multiline_records, num_fields).select(record_columns))
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _with_fields(df: DataFrame, num_fields: int) -> DataFrame:
    """Replace ``value`` with its parsed fields, surplus fields and the metadata needed to reconstruct the text."""
    value = col("value")
    text = col("text")
    fields = col("fields")
    line_end = when(value.endswith("\r"), "\r").otherwise("")
    stripped_value = when(
        value.endswith("\r"), left(value, length(value) - 1)
    ).otherwise(value)
    raw_fields = regexp_extract_all(
        concat(text, lit(",")), lit(_DELIMITED_FIELD_PATTERN)
    )
    has_quotes = col("quoted_text").isNotNull()
    parsed_fields = when(
        text.contains('"'), transform(raw_fields, field_value)
    ).otherwise(split(text, ","))
    surplus = when(
        array_size(fields) > num_fields,
        array_join(F.slice(fields, num_fields + 1, array_size(fields)), ","),
    )
    values = {
        name: get(fields, index) for index, name in enumerate(field_names(num_fields))
    }
    output_columns = {
        name: when(has_quotes | (field != ""), field) for name, field in values.items()
    }
    output_columns |= {
        SURPLUS: surplus,
        "line_end": line_end,
        "fields_found": array_size(fields),
    }
    parsed_columns = {
        "fields": parsed_fields,
        "quoted_text": when(text.contains('"'), text),
    }
    parsed_rows = df.withColumn("text", stripped_value).withColumns(parsed_columns)
    return parsed_rows.withColumns(output_columns).drop("value", "text", "fields")


def _scan_lines(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read and parse each line, adding quote state flags and an ID that is consecutive within its split."""
    value = col("value")
    lines = spark.read.text(str(path), lineSep="\n").select(
        value,
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("arrival"),
        is_valid_utf8(value).alias("is_utf8"),
        value.isin("", "\r").alias("is_blank"),
        _has_unclosed_quote(value).alias("opens"),
        (~value.contains('"') | _has_unclosed_quote(concat(lit('"'), value))).alias(
            "stays_open"
        ),
    )
    return _with_fields(lines, num_fields)


def _steps(lines: DataFrame) -> DataFrame:
    """Return the lines that may change the quote state, preceded in each split by a no-op row with split metadata.

    ``until`` is the ``arrival`` ID of the next such line, or of the last line in the split.
    """
    opens = col("opens")
    stays_open = col("stays_open")
    split_summaries = lines.groupBy(*_SPLIT_KEYS).agg(
        (F.min("arrival") - 1).alias("arrival"),
        F.max("arrival").alias("last"),
        F.min(when(~col("is_blank"), col("arrival"))).alias("first_text"),
        bool_and("is_utf8").alias("is_utf8"),
        lit(0).alias("flips"),
    )
    transitions = (
        lines.filter(opens | ~stays_open)
        .transform(
            lookup_join,
            lines.filter(opens).select("file").distinct(),
            ["file"],
            "left_semi",
        )
        .select(
            *_SPLIT_KEYS,
            "arrival",
            opens,
            (opens & ~stays_open).cast("int").alias("flips"),
            when(opens == stays_open, opens.cast("int")).alias("settles"),
        )
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("arrival")
    end_line_id = coalesce(
        lead("arrival").over(split_window), F.max("last").over(split_window)
    )
    return _with_quote_state_history(
        split_summaries.unionByName(transitions, allowMissingColumns=True), split_window
    ).withColumn("until", end_line_id)


def _compute_split_start_states(transitions: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, its ``arrival``-to-line-number offset and its file's header line."""
    splits = transitions.groupBy(*_SPLIT_KEYS).agg(
        (F.max("last") - F.min("arrival")).alias("lines"),
        F.sum("flips").alias("flips"),
        max_by(_quote_state_after(lit(None)), "arrival").alias("settles"),
        *[
            F.max(name).alias(name)
            for name in ("last", "first_text", "is_utf8", "opens")
        ],
    )
    file_window = Window.partitionBy("file")
    ordered_file_window = file_window.orderBy("split")
    unquoted_state = lit(0)
    return (
        _with_quote_state_history(splits, ordered_file_window)
        .withColumn("to_line", F.sum("lines").over(ordered_file_window) - col("last"))
        .select(
            *_SPLIT_KEYS,
            "to_line",
            "is_utf8",
            "opens",
            _quote_state_before(unquoted_state).alias("split_start"),
            F.min(col("first_text") + col("to_line"))
            .over(file_window)
            .alias("header_line"),
            (
                max_by(_quote_state_after(unquoted_state), "split").over(file_window)
                == 1
            ).alias("ends_open"),
        )
    )


def _map_multiline_records(transitions: DataFrame, splits: DataFrame) -> DataFrame:
    """Map the ``arrival`` ID of each line in a multiline record to that record's number within its file."""
    initial_state = col("split_start")
    first_line_id = col("arrival") + _quote_state_before(initial_state)
    fragments = (
        lookup_join(
            transitions,
            splits.select(*_SPLIT_KEYS, "split_start", "to_line"),
            _SPLIT_KEYS,
            "inner",
        )
        .filter(
            (_quote_state_after(initial_state) == 1) & (first_line_id <= col("until"))
        )
        .withColumn("piece", explode(sequence(first_line_id, "until")))
        .select(
            "file",
            col("piece").alias("arrival"),
            (col("piece") + col("to_line")).alias("line"),
            (col("piece") == col("arrival")).cast("int").alias("starts_record"),
        )
    )
    return scan_in_order(
        fragments, ["file"], ["line"], sums={"record_no": "starts_record"}
    ).select("arrival", "record_no")


def _with_quote_state_history(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """For each line or split, add the prior toggle count and the last reset state with toggles up to it cancelled."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = transitions.withColumn(
        "flips_before", coalesce(F.sum("flips").over(preceding_window), lit(0))
    )
    adjusted_reset_state = col("settles") + col("flips_before") + col("flips")
    return transitions.withColumn(
        "settled_before",
        last(adjusted_reset_state, ignorenulls=True).over(preceding_window),
    )


def _quote_state_before(initial_state: Column) -> Column:
    """Return the state before each transition, given ``initial_state``: 1 inside a quoted field and 0 outside."""
    return (coalesce("settled_before", initial_state) + col("flips_before")) % 2


def _quote_state_after(initial_state: Column) -> Column:
    return coalesce("settles", (_quote_state_before(initial_state) + col("flips")) % 2)
