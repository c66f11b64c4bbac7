"""Database-style constraints as distributed checks that flag invalid rows instead of failing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tillhouse.functions.columns import all_not_null, column, columns, quote_identifier
from tillhouse.functions.parsing import lossless_cast, parse_text
from tillhouse.operators.skew import find_hot_keys, join_dimension, flag_first_per_key
from tillhouse.operators.unique_keys import flag_unique_key_conflicts
from tillhouse.session import can_broadcast
from tillhouse.storage.scratch import Stager, stage

REASONS_COLUMN = "reasons"
RECORD_COLUMN = "record"

_SEPARATOR = "\x1f"
_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL expression used if the input lacks the column."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    max_whole_digits: int | None = None
    default: str = "NULL"


@dataclass(frozen=True)
class TableConstraints:
    """The schema and constraints that rows must satisfy to be loaded into a table.

    Attributes:
        fields: The table's column definitions.
        key: The primary key columns.
        unique: Additional unique keys. A row is rejected if it shares any key with a
            higher-priority row that was accepted.
        foreign_keys: Maps a column to the parent table that must contain its value in a column of
            the same name.
        keep: Which row to keep among those with the same key: ``earliest`` or ``latest``.
        version: The column that orders rows for ``keep``. Ties go to the row that sorts first.
        minimums: Maps a column to its minimum allowed value.
        check_sizes: Whether to enforce ``max_length`` and ``max_whole_digits``. Parquet needs
            neither, but a relational target does.
        null_invalid: Whether to set an invalid optional value to null instead of rejecting the row.
    """

    fields: Sequence[Field]
    key: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    keep: str = "earliest"
    version: str | None = "extraction_timestamp"
    minimums: Mapping[str, float] = field(default_factory=dict)
    check_sizes: bool = False
    null_invalid: bool = False
    unique: Sequence[Sequence[str]] = ()

    def __post_init__(self):
        if self.keep not in ("earliest", "latest"):
            raise ValueError(f"keep must be earliest or latest, not {self.keep!r}")

    @property
    def names(self) -> list[str]:
        return [field_def.name for field_def in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote_identifier(field_def.name)} {field_def.data_type}"
            for field_def in self.fields
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [tuple(key) for key in (self.key, *self.unique) if key]

    @property
    def shuffle_keys(self) -> list[tuple[str, ...]]:
        """The keys that :func:`screen` shuffles on."""
        return [(name,) for name in self.foreign_keys] + self.unique_keys

    @property
    def preference(self) -> list[Column]:
        """The sort order that determines which row is kept for a duplicate key."""
        tiebreakers = [column(name).asc_nulls_last() for name in self.names]
        if self.version not in self.names:
            return tiebreakers
        direction = F.asc_nulls_last if self.keep == "earliest" else F.desc_nulls_last
        return [direction(column(self.version)), *tiebreakers]


def conform_to_schema(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Cast every row of ``df`` to the declared schema and add its rejection ``reasons``.

    Each reason has the form ``column:error``, where the error is ``missing``, ``invalid``,
    ``too_long``, ``overflow`` or ``too_small``. Rejected rows keep their raw values in ``record``.
    """
    typed_cols, reasons = [], []
    for field_def, target_field in zip(constraints.fields, constraints.schema):
        raw, value = _get_raw_and_typed_values(df, field_def, target_field.dataType)
        typed_cols.append(value.alias(field_def.name))
        reasons.append(_rejection_reason(field_def, constraints, raw, value))
    raw_row = F.struct(*columns(df.columns)).alias(RECORD_COLUMN)
    validated_df = df.select(
        *typed_cols, F.concat_ws(_SEPARATOR, *reasons).alias(REASONS_COLUMN), raw_row
    )
    # Most rows are valid, so only split the reasons and serialize the record for rejected rows.
    is_rejected = F.col(REASONS_COLUMN) != ""
    return validated_df.withColumns(
        {
            REASONS_COLUMN: F.when(
                is_rejected, F.split(REASONS_COLUMN, _SEPARATOR)
            ).otherwise(F.array()),
            RECORD_COLUMN: F.when(
                is_rejected, F.to_json(RECORD_COLUMN, _RECORD_JSON_OPTIONS)
            ),
        }
    )


def screen(
    df: DataFrame,
    constraints: TableConstraints,
    parents: Mapping[str, DataFrame] | None = None,
    stored: DataFrame | None = None,
    stager: Stager = stage,
) -> DataFrame:
    """Apply :func:`conform_to_schema`, then validate foreign keys and unique keys.

    At most one row is accepted per unique key. The additional errors are ``unknown`` (the value is
    not in its table in ``parents``), ``already_stored`` (the key exists in ``stored``) and
    ``repeated`` (another row in the batch with the same key was kept).
    """
    result_df = conformed_df = conform_to_schema(df, constraints)
    if not constraints.shuffle_keys:
        return result_df
    keys = constraints.unique_keys
    bounds_exprs = [
        _min_max_bounds(result_df, key[0], stored) for key in keys if stored is not None
    ]
    key_stats = find_hot_keys(result_df, *constraints.shuffle_keys, also=bounds_exprs)
    hot_keys = dict(zip(constraints.shuffle_keys, key_stats))
    key_bounds = key_stats[len(constraints.shuffle_keys) :]
    has_match = F.col("_found").isNotNull()

    for name, table in constraints.foreign_keys.items():
        parent_keys_df = parents[table].select(column(name)).distinct()
        result_df = join_dimension(
            result_df, _with_found_flag(parent_keys_df), [name], hot_keys[(name,)]
        )
        result_df = _add_rejection_reason(
            result_df, column(name).isNotNull() & ~has_match, f"{name}:unknown"
        ).drop("_found")
    for key, bounds in zip(keys, key_bounds):
        # Only the primary key is guaranteed to be unique in the stored rows.
        is_primary_key = key == tuple(constraints.key)
        batch_keys_df = conformed_df.select(*columns(key)).distinct()
        stored_keys_df = stored.filter(_is_within_bounds(bounds, key[0])).select(
            *columns(key)
        )
        # Spark broadcasts the keys of a small batch, so a large table is scanned but not shuffled.
        # For a large batch, the semi join only pays off if it leaves less to salt or deduplicate.
        if hot_keys[key] or not is_primary_key or can_broadcast(batch_keys_df):
            stored_keys_df = stored_keys_df.join(batch_keys_df, list(key), "left_semi")
        result_df = join_dimension(
            result_df,
            _with_found_flag(
                stored_keys_df if is_primary_key else stored_keys_df.distinct()
            ),
            key,
            hot_keys[key],
        )
        result_df = _add_rejection_reason(
            result_df, has_match, f"{'+'.join(key)}:already_stored"
        ).drop("_found")

    if len(keys) > 1:
        result_df = flag_unique_key_conflicts(
            result_df, keys, constraints.preference, is_accepted(), "_lost", stager
        )
    elif keys:
        is_eligible = is_accepted() & all_not_null(keys[0])
        result_df = flag_first_per_key(
            result_df,
            keys[0],
            constraints.preference,
            hot_keys[keys[0]],
            "_wins",
            is_eligible,
        )
        result_df = result_df.withColumn("_lost", F.when(~F.col("_wins"), 0))
    for key_index, key in enumerate(keys):
        result_df = _add_rejection_reason(
            result_df, F.col("_lost") == key_index, f"{'+'.join(key)}:repeated"
        )
    return result_df.drop("_wins", "_lost")


def is_accepted() -> Column:
    """Return a condition that is true for validated rows with no rejection reasons."""
    return F.size(REASONS_COLUMN) == 0


def get_accepted_rows(
    validated_df: DataFrame, constraints: TableConstraints
) -> DataFrame:
    """Return the rows that passed validation, with only the declared columns."""
    return validated_df.filter(is_accepted()).select(*columns(constraints.names))


def get_rejected_rows(
    validated_df: DataFrame, constraints: TableConstraints
) -> DataFrame:
    """Return the rejected rows as a JSON ``record`` with their ``reasons``.

    The output schema is the same for every feed, so rejects can be stored together as feeds evolve.
    """
    record = F.coalesce(RECORD_COLUMN, to_json_record(constraints.names)).alias(
        RECORD_COLUMN
    )
    return validated_df.filter(~is_accepted()).select(record, REASONS_COLUMN)


def to_json_record(names: Sequence[str]) -> Column:
    """Serialize the given columns as the JSON ``record`` of a rejected row."""
    return F.to_json(F.struct(*columns(names)), _RECORD_JSON_OPTIONS).alias(
        RECORD_COLUMN
    )


def _get_raw_and_typed_values(
    df: DataFrame, field_def: Field, data_type: DataType
) -> tuple[Column, Column]:
    if field_def.name not in df.columns:
        default = F.expr(field_def.default).cast(data_type)
        return default, default
    raw = column(field_def.name)
    source_type = df.schema[field_def.name].dataType
    # Decimals with a scale of 2 or more (e.g. cents) allow rounding. Any other lossy cast is invalid.
    if isinstance(data_type, DecimalType) and data_type.scale >= 2:
        is_string = isinstance(source_type, StringType)
        return raw, parse_text(raw, data_type) if is_string else raw.try_cast(data_type)
    return raw, lossless_cast(raw, source_type, data_type)


def _rejection_reason(
    field_def: Field, constraints: TableConstraints, raw: Column, value: Column
) -> Column:
    """Return the rejection reason for the first check that a value fails, or null if it is valid."""
    violations = {}
    if field_def.required:
        violations["missing"] = raw.isNull()
    if field_def.required or not constraints.null_invalid:
        violations["invalid"] = raw.isNotNull() & value.isNull()
    if constraints.check_sizes and field_def.max_length is not None:
        violations["too_long"] = F.length(value) > field_def.max_length
    if constraints.check_sizes and field_def.max_whole_digits is not None:
        violations["overflow"] = F.abs(value) >= 10**field_def.max_whole_digits
    if field_def.name in constraints.minimums:
        violations["too_small"] = value < constraints.minimums[field_def.name]
    reasons = (
        F.when(condition, f"{field_def.name}:{error}")
        for error, condition in violations.items()
    )
    return F.coalesce(*reasons, F.lit(None))


def _min_max_bounds(batch_df: DataFrame, name: str, stored: DataFrame) -> Column:
    """Return a min/max aggregate for a column, or null if it cannot be used to prune ``stored``."""
    data_type = batch_df.schema[name].dataType
    if data_type != stored.schema[name].dataType or not isinstance(
        data_type, StringType | IntegralType
    ):
        return F.lit(None)
    return F.struct(F.min(column(name)), F.max(column(name)))


def _is_within_bounds(bounds: Row | None, name: str) -> Column:
    """Build a range filter. IDs mostly increase over time, so pushdown skips older Parquet files."""
    return F.lit(True) if bounds is None else column(name).between(*bounds)


def _with_found_flag(keys_df: DataFrame) -> DataFrame:
    return keys_df.withColumn("_found", F.lit(True))


def _add_rejection_reason(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    updated_reasons = F.when(
        condition, F.array_append(REASONS_COLUMN, reason)
    ).otherwise(F.col(REASONS_COLUMN))
    return df.withColumn(REASONS_COLUMN, updated_reasons)
