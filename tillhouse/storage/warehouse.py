"""Named Parquet tables under a single root directory.

Spark's overwrite mode deletes a table before writing the new data, and its append mode duplicates
rows when a job is rerun. To avoid both, every write goes to a new directory and is then committed
with a small manifest that lists the table's current directories::

    <root>/raw_data/sales/data-<id>/part-*.parquet
    <root>/raw_data/sales/listings/00000007.json

A failed write therefore leaves the table unchanged, and a DataFrame is a snapshot of the table at
read time. Files are never deleted. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import dataclasses
import logging
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import TableExistsError, TableNotFoundError
from tillhouse.functions.columns import column
from tillhouse.operators.shaping import align_to_schema
from tillhouse.session import to_struct_type, create_local_df
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.scratch import new_scratch_path, stage

logger = logging.getLogger(__name__)

BATCH_ID_SEPARATOR = "/batch#"

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)?", re.ASCII)
_DEFAULT_SCHEMA = "public"
_PARTITION_COLUMN = "stored_part"
_UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one version of a table.

    ``folders`` maps data directories to partition values, ``loads`` maps load IDs to the
    directories they wrote, and ``number`` is the version number.
    """

    schema_json: dict
    month_of: str | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    loads: dict[str, str] = field(default_factory=dict)
    number: int = 0
    hash_of: str | None = None
    buckets: int = 0
    sorted_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)

    @property
    def part_column(self) -> str | None:
        return self.month_of or self.hash_of

    @property
    def part(self) -> Column:
        value = column(self.part_column)
        if self.month_of is None:
            return F.pmod(F.xxhash64(value.cast("string")), F.lit(self.buckets)).cast(
                "string"
            )
        return F.coalesce(
            F.trunc(value.try_cast("date"), "month").cast("string"),
            F.lit(_UNDATED_PARTITION),
        )


class Warehouse:
    """A collection of tables named ``schema.table``. Write methods return the rows written.

    A ``load_id`` makes a write idempotent: repeating it is a no-op that returns the rows originally
    written, so restarted jobs and replayed batches are safe. For IDs of the form
    ``<stream>/batch#<number>``, only the latest one per stream is retained.

    A table can be partitioned by the month or the hash of one column, so that individual partitions
    can be read and rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(HadoopPath(spark, root))
        self._last_seen: dict[str, int] = {}

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        logger.info("sandbox warehouse at %s", warehouse.root)
        return warehouse

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` under the warehouse root, so that it is cleaned up along with a sandbox."""
        return stage(df, f"{self.root}/stages")

    def tables(self) -> list[str]:
        """Return the qualified names of all tables."""
        paths = HadoopPath(self.spark, f"{self.root}/*/*/listings").matches()
        return sorted(
            filter(self.exists, (".".join(path.split("/")[-3:-1]) for path in paths))
        )

    def exists(self, table: str) -> bool:
        return self._find(table) is not None

    def has_load(self, table: str, load_id: str) -> bool:
        manifest = self._find(table)
        return manifest is not None and load_id in manifest.loads

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to partitions returned by :meth:`parts`."""
        manifest = self._get(table)
        paths = [
            path
            for path, partition in manifest.folders.items()
            if parts is None or partition in parts
        ]
        return self._scan(manifest.schema, paths)

    def month_column(self, table: str) -> str | None:
        """Return the column used for monthly partitioning, if any."""
        return self._get(table).month_of

    def part_column(self, table: str) -> str | None:
        """Return the column that partition values are derived from, or None if unpartitioned."""
        return self._get(table).part_column

    def stored_parts(self, table: str) -> set[str]:
        """Return the table's non-empty partitions."""
        return set(self._get(table).folders.values()) - {None}

    def parts(self, table: str, rows: DataFrame) -> set[str] | None:
        """Return the partitions that ``rows`` map to, or None if the table is unpartitioned."""
        manifest = self._get(table)
        if manifest.part_column is None:
            return None
        return {
            partition
            for (partition,) in rows.select(manifest.part).distinct().collect()
        }

    def folders(self, table: str) -> list[str]:
        """Return the current snapshot's data directories. The table's others can be expired."""
        return list(self._get(table).folders)

    def create(
        self,
        table: str,
        schema: StructType | str,
        month_of: str | None = None,
        hash_of: str | None = None,
        buckets: int = 8,
        sorted_by: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist.

        ``month_of`` partitions it by month; ``hash_of`` hashes it into ``buckets`` partitions.
        ``sorted_by`` sorts the files in each partition, enabling data skipping on that column.
        """
        if not self.exists(table):
            layout = {"hash_of": hash_of, "buckets": buckets, "sorted_by": sorted_by}
            self._publish(
                table, _Manifest(to_struct_type(schema).jsonValue(), month_of, **layout)
            )

    def attach(self, table: str, path: str) -> None:
        """Register the Parquet data at ``path`` as a new table. Those files are never modified."""
        if self.exists(table):
            raise TableExistsError(f"table {table} exists already")
        schema = self.spark.read.parquet(path).schema
        data_dirs = {str(HadoopPath(self.spark, path)): None}
        self._publish(table, _Manifest(schema.jsonValue(), folders=data_dirs))

    def append(
        self, table: str, rows: DataFrame, load_id: str | None = None
    ) -> DataFrame:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        manifest = self._find(table) or _Manifest(rows.schema.jsonValue())
        return self._write(
            table, manifest, align_to_schema(rows, manifest.schema), load_id
        )

    def replace_load(
        self, table: str, rows: DataFrame, load_id: str | None
    ) -> DataFrame:
        """Like :meth:`append`, but replace any rows previously written with this ``load_id``."""
        manifest = self._find(table)
        if manifest is None or load_id not in manifest.loads:
            return self.append(table, rows, load_id)
        loads = dict(manifest.loads)
        previous_dir = loads.pop(load_id)
        retained_dirs = {
            path: partition
            for path, partition in manifest.folders.items()
            if not path.startswith(previous_dir)
        }
        base_manifest = dataclasses.replace(
            manifest, folders=retained_dirs, loads=loads
        )
        return self._write(
            table, base_manifest, align_to_schema(rows, manifest.schema), load_id
        )

    def replace(
        self, table: str, rows: DataFrame, load_id: str | None = None
    ) -> DataFrame:
        """Overwrite a table's data and schema. Create the table if it does not exist."""
        base_manifest = self._find(table) or _Manifest({})
        if base_manifest.part_column not in rows.columns:
            base_manifest = dataclasses.replace(
                base_manifest, month_of=None, hash_of=None
            )
        manifest = dataclasses.replace(
            base_manifest, schema_json=rows.schema.jsonValue(), folders={}
        )
        return self._write(table, manifest, rows, load_id)

    def rewrite(
        self,
        table: str,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        load_id: str | None = None,
    ) -> DataFrame:
        """Overwrite the partitions in ``parts``, or by default the whole table, with ``rows``.

        The table schema is unchanged. Extra columns in ``rows`` are returned to the caller but are
        not added to the table.
        """
        manifest = self._get(table)
        retained_dirs = {
            path: partition
            for path, partition in manifest.folders.items()
            if parts is not None and partition not in parts
        }
        return self._write(
            table, dataclasses.replace(manifest, folders=retained_dirs), rows, load_id
        )

    def _write(
        self, table: str, manifest: _Manifest, rows: DataFrame, load_id: str | None
    ) -> DataFrame:
        if load_id in manifest.loads:
            return self._scan(rows.schema, [manifest.loads[load_id]])
        output_dir = f"{self._home(table)}/data-{uuid.uuid4().hex}"
        if manifest.part_column is None:
            rows.write.parquet(output_dir)
            new_dirs = {output_dir: None}
        else:
            # Rebalance to get evenly sized files and to split skewed partitions across tasks.
            partitioned_df = rows.withColumn(_PARTITION_COLUMN, manifest.part).hint(
                "rebalance", _PARTITION_COLUMN
            )
            if manifest.sorted_by in rows.columns:
                partitioned_df = partitioned_df.sortWithinPartitions(
                    _PARTITION_COLUMN, column(manifest.sorted_by)
                )
            partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(output_dir)
            partition_dirs = (
                name
                for name in HadoopPath(self.spark, output_dir).names()
                if "=" in name
            )
            new_dirs = {
                f"{output_dir}/{name}": name.partition("=")[2]
                for name in partition_dirs
            }
        stream_id, separator, _ = (load_id or "").partition(BATCH_ID_SEPARATOR)
        loads = {
            k: v
            for k, v in manifest.loads.items()
            if not (separator and k.startswith(stream_id + separator))
        }
        loads |= {load_id: output_dir} if load_id else {}
        data_dirs = manifest.folders | new_dirs
        self._publish(
            table, dataclasses.replace(manifest, folders=data_dirs, loads=loads)
        )
        return self._scan(rows.schema, [output_dir])

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema.toNullable())
        return self.spark.read.schema(schema).parquet(*paths).drop(_PARTITION_COLUMN)

    def _home(self, table: str) -> str:
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"{table!r} is not a table name of the form schema.table")
        schema, _, name = table.rpartition(".")
        return f"{self.root}/{schema or _DEFAULT_SCHEMA}/{name}"

    def _listing_file(self, table: str, version: int) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self._home(table)}/listings/{version:08d}.json"
        )

    def _find(self, table: str) -> _Manifest | None:
        """Return the latest manifest, or None if the table does not exist.

        Only the first lookup lists the directory. Later ones probe forward from the cached version.
        """
        version = self._last_seen.get(table)
        if not version or not self._listing_file(table, version).exists():
            latest_file = HadoopPath(
                self.spark, f"{self._home(table)}/listings/*.json"
            ).last_match()
            version = int(latest_file.name.removesuffix(".json")) if latest_file else 0
        while version and self._listing_file(table, version + 1).exists():
            version += 1
        self._last_seen[table] = version
        return (
            _Manifest(**self._listing_file(table, version).read_json())
            if version
            else None
        )

    def _get(self, table: str) -> _Manifest:
        manifest = self._find(table)
        if manifest is None:
            raise TableNotFoundError(f"table {table} does not exist in {self.root}")
        return manifest

    def _publish(self, table: str, manifest: _Manifest) -> None:
        manifest = dataclasses.replace(manifest, number=manifest.number + 1)
        self._listing_file(table, manifest.number).write_json(
            dataclasses.asdict(manifest)
        )
        self._last_seen[table] = manifest.number
