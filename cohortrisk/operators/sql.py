"""Ad hoc SQL queries over a DataFrame registered as a temporary view."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

CLEANED_VIEW = "cardio_table"

RATE_REPORT_TEMPLATE = f"""
    SELECT category,
           count(*) AS total_people,
           sum(cardio) AS sick_people,
           round(sick_people / total_people * 100, 2) AS risk_percentage
    FROM (SELECT IDENTIFIER(:column) AS category, cardio FROM {CLEANED_VIEW})
    GROUP BY category
    ORDER BY category NULLS FIRST
"""


def run_sql(
    df: DataFrame,
    statement: str,
    view: str = CLEANED_VIEW,
    columns: Mapping[str, str] | None = None,
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run a parameterised SQL statement.

    ``values`` bind to ``:name`` markers and ``columns`` to ``IDENTIFIER(:name)`` markers. Neither
    is interpreted as SQL. Raises ``ValueError`` if ``columns`` names a column missing from ``df``.
    """
    params = dict(values or {})
    for marker, column in (columns or {}).items():
        if column not in df.columns:
            raise ValueError(
                f"{view} has no column {column!r}; it has {', '.join(df.columns)}"
            )
        params[marker] = "`" + column.replace("`", "``") + "`"
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement, params)


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows, sorting by ``order_by`` first if given."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)
