"""Lossless conversion of tables from external systems to the declared column names and types."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, raise_error, when
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.schemas import DATE, FLAG, TEXT, TIME

# Spark also parses timestamps with a time zone or nanoseconds, but silently drops those parts.
NAIVE_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?\z"


@dataclass(frozen=True)
class TableDump:
    """A raw database table dump. ``names`` maps declared column names to source column names."""

    rows: DataFrame
    names: Mapping[str, str] = field(default_factory=dict)

    def converted(
        self, schema: StructType, optional: Collection[str] = ()
    ) -> DataFrame:
        """Convert the rows to ``schema``, preserving nulls and duplicates.

        A missing column raises immediately, unless it is ``optional``, in which case it is filled
        with nulls. A value that cannot be cast losslessly fails the job that reads it.
        """
        return self.rows.select(
            *(self._column(target, target.name in optional) for target in schema)
        )

    def _column(self, target_field: StructField, is_optional: bool) -> Column:
        source_name = self.names.get(target_field.name, target_field.name)
        if source_name not in self.rows.columns:
            if is_optional:
                return lit(None).cast(target_field.dataType).alias(target_field.name)
            raise SchemaMismatchError(
                f"the dump lacks {source_name}, which should hold {target_field.name}"
            )
        source_col = self.rows[f"`{source_name}`"]
        source_type = self.rows.schema[source_name].dataType
        target_type = target_field.dataType
        if source_type == target_type:
            return source_col.alias(target_field.name)

        cast_col = source_col.try_cast(target_type)
        is_lossless = cast_col.isNotNull() & _is_lossless_cast(
            source_col, source_type, target_type, source_name
        )
        error_prefix = lit(
            f"{source_name} has a value that {target_type.simpleString()} cannot hold exactly: "
        )
        cast_error = raise_error(concat(error_prefix, source_col.cast(TEXT)))
        return (
            when(source_col.isNull() | is_lossless, cast_col)
            .otherwise(cast_error)
            .alias(target_field.name)
        )


def _is_lossless_cast(
    column: Column, source_type: DataType, target_type: DataType, name: str
) -> Column:
    if source_type == TEXT and target_type == TIME:
        return column.rlike(NAIVE_TIMESTAMP_PATTERN)
    if source_type == TEXT and isinstance(target_type, NumericType):
        return column.rlike(
            rf"^[+-]?\d*(\.\d{{0,{getattr(target_type, 'scale', 0)}}}0*)?\z"
        )
    both_numeric_or_bool = all(
        isinstance(t, NumericType) or t == FLAG for t in (source_type, target_type)
    )
    if (
        both_numeric_or_bool
        or source_type == TEXT
        or {source_type, target_type} == {DATE, TIME}
    ):
        return column.try_cast(target_type).try_cast(source_type) == column
    raise SchemaMismatchError(
        f"{name} is {source_type.simpleString()}, not {target_type.simpleString()}"
    )
