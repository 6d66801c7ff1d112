"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, alias_columns, fill_null

ROW_KEY_COLUMNS = ("id", "text_hash")
"""Composite document key. Includes the text hash because ids may be null or duplicated."""


def sanitize_text(text: ColumnOrName) -> Column:
    """Make text safe for Python by filling nulls with "" and replacing invalid UTF-8 bytes."""
    return F.make_valid_utf8(fill_null(text, ""))


def pack_row(df: DataFrame, /, **extra_columns: ColumnOrName) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the operator's extra columns."""
    return df.select(F.struct("*").alias("row"), *alias_columns(extra_columns))


def keyed(
    docs: DataFrame, id_column: str, text_column: str, **extra_columns: ColumnOrName
) -> DataFrame:
    """Pack documents with `pack_row`, adding `ROW_KEY_COLUMNS` and a non-null ``text``."""
    text = fill_null(text_column, "")
    return pack_row(
        docs, id=id_column, text_hash=F.xxhash64(text), text=text, **extra_columns
    )


def unpack_row(df: DataFrame, /, **findings: ColumnOrName) -> DataFrame:
    """Restore the columns packed by `pack_row` and add ``findings``, replacing same-named ones."""
    names_by_lowercase = {name.lower(): name for name in findings}
    input_columns: dict[str, Column] = {
        names_by_lowercase.get(name.lower(), name): F.col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    columns = input_columns | findings
    # Rename last, or a ``findings`` expression could resolve an input column as a lateral alias.
    return df.select(
        *alias_columns({f"_{i}": c for i, c in enumerate(columns.values())})
    ).toDF(*columns)
