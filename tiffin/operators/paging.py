"""Offset pagination. Each task keeps only its top N rows, which avoids a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc


def get_page(
    df: DataFrame, order: Sequence[tuple[str, bool]], page_size: int, offset: int = 0
) -> DataFrame:
    """Return up to ``page_size`` rows starting at ``offset``, with their zero-based global ``list_position``.

    ``order`` holds ``(column, ascending)`` pairs. It must leave no ties, or pages may overlap.
    """
    sort_columns = [
        asc(column) if ascending else desc(column) for column, ascending in order
    ]
    order_by_sql = ", ".join(
        f"{column} {'ASC' if ascending else 'DESC'}" for column, ascending in order
    )
    page_df = df.orderBy(*sort_columns).offset(offset).limit(page_size)
    return page_df.selectExpr(
        f"{offset - 1}L + row_number() OVER (ORDER BY {order_by_sql}) AS list_position",
        "*",
    )
