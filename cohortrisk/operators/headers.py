"""Parse delivered lines by each file's header names instead of by column position."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions import cells
from cohortrisk.operators.parsing import record_lines
from cohortrisk.schemas import RECORD_COLUMNS

MAX_EXTRA_COLUMNS = 1_000


def file_columns(lines: DataFrame) -> DataFrame:
    """Return each file's header ``names``, ``missing_columns`` and ``extra_columns``.

    Files without a line 1 are omitted. Names are trimmed, unquoted and lowercased (ASCII only).
    Empty names are not treated as columns.
    """
    expected_columns = F.lit(list(RECORD_COLUMNS))
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", cells.header_names(F.col("line_text")).alias("names"))
        .withColumn("missing_columns", F.array_except(expected_columns, "names"))
        .withColumn(
            "extra_columns",
            F.array_except(F.array_remove("names", ""), expected_columns),
        )
    )


def parse_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the record columns as doubles, and an ``extras`` map of other non-empty named fields.

    ``headers`` is the output of ``file_columns(lines)``. Files without a header produce no rows.
    Missing columns and non-numeric fields become null. If a header name is duplicated, its first
    occurrence is used.
    """

    def get_positions(names: Column) -> Column:
        return F.transform(
            names, lambda name: F.array_position("names", name).cast("int") - 1
        )

    layouts = headers.select(
        "file_name",
        "extra_columns",
        get_positions(F.col("extra_columns")).alias("extra_places"),
        get_positions(F.lit(list(RECORD_COLUMNS))).alias("places"),
    )
    values = [
        cells.cell_value(F.get("cells", F.get("places", index)), "double").alias(name)
        for index, name in enumerate(RECORD_COLUMNS)
    ]
    line_text = F.col("line_text")
    extra_values = F.transform(
        "extra_places", lambda index: cells.field_text(line_text, index)
    )
    extras = F.map_filter(
        F.map_from_arrays("extra_columns", extra_values), lambda _, value: value != ""
    )
    # As in positional parsing, the generator stops downstream filters from re-parsing each line.
    return (
        record_lines(lines)
        .join(layouts, "file_name")
        .withColumn("cells", cells.split_cells(line_text, -1))
        .select(
            *lines.columns, F.inline(F.array(F.struct(*values, extras.alias("extras"))))
        )
    )


def extra_fields() -> Column:
    """Format a record's ``extras`` map as a sorted array of ``name=value`` strings."""
    entries = F.map_entries("extras")
    return F.sort_array(
        F.transform(entries, lambda entry: F.concat_ws("=", entry.key, entry.value))
    )


def typed_extras(
    records: DataFrame, headers: DataFrame, reserved_names: Collection[str]
) -> list[Column]:
    """Return a column per extra header name, cast to the narrowest type that fits all its values.

    Underscores are appended to names that collide case-insensitively with ``reserved_names`` or
    with another extra column.
    """
    names_df = (
        headers.select(F.explode("extra_columns"))
        .distinct()
        .limit(MAX_EXTRA_COLUMNS + 1)
    )
    names = sorted(name for name, in names_df.collect())
    if len(names) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The headers name more than {MAX_EXTRA_COLUMNS} extra columns"
        )
    if not names:
        return []
    widest_type = F.max(cells.narrowest_type(cells.as_cell(F.col("value"))))
    types = dict(
        records.select(F.explode("extras")).groupBy("key").agg(widest_type).collect()
    )
    columns, used_names = [], set(reserved_names)
    for name in names:
        output_name = name
        while output_name.casefold() in used_names:
            output_name += "_"
        used_names.add(output_name.casefold())
        data_type = cells.WIDENING_TYPES[types.get(name, -1)]
        columns.append(F.col("extras")[name].cast(data_type).alias(output_name))
    return columns
