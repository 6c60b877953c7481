"""Column expression helpers shared by several operators."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a string column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def unpack_struct(
    struct_col: str, fields: Sequence[str], exclude: Collection[str]
) -> list[Column]:
    """Return struct fields as top-level columns, skipping any whose lowercase name is excluded."""
    return [
        F.col(struct_col)[name].alias(name)
        for name in fields
        if name.lower() not in exclude
    ]


def indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    count = F.size(array)
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def total(array: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over the elements of an array."""
    return F.aggregate(array, F.lit(0).cast("long"), lambda acc, x: acc + value_fn(x))


def has_word(line: Column) -> Column:
    """Return whether a line contains anything other than ASCII whitespace."""
    return F.ltrim(line, F.lit(WHITE_SPACE)) != ""
