"""A Parquet table that supports lookups and upserts by key without a full scan or rewrite."""

import json
from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from recallmill.operators.joins import prefilter_by_keys, lookup_join, sparse_join
from recallmill.operators.shaping import empty_df, union_all
from recallmill.sources.folders import Folder
from recallmill.sources.versions import Versions

BUCKET_BYTES = 64 << 20
TARGET_PARTITION_BYTES = 8 << 20
MAX_BUCKETS = 1 << 16
MIN_MERGED_LAYERS = 4
LAYER_MANIFEST_FILE = "_layers.json"


class Layer(NamedTuple):
    """A Parquet folder under the table's root, partitioned by hash bucket."""

    path: str
    size: int
    buckets: int


class KeyedTable:
    """A versioned merge-on-read table that resolves each key from the newest layer containing it.

    Each version has a manifest of its layers, and a write adds one layer atomically. An older layer
    is compacted with newer ones only when their combined size reaches its own, which keeps the
    layer count low and write amplification logarithmic. A key may have multiple rows, which are
    replaced together; without ``keys`` the table is append-only. Large layers are hash-bucketed on
    the ``bucket_by`` keys, so a lookup scans only the buckets for the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.versions = Versions(spark, root)
        self._spark = spark
        self._root = root.rstrip("/") + "/"
        self._columns = schema.names
        self._schema = StructType([*schema, StructField("_deleted", BooleanType())])
        self._keys = list(keys)
        self._bucket_by = list(bucket_by)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.versions.latest() > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later writes."""
        return self._visible(
            self._newest([self._scan(layer) for layer in self._layers()])
        )

    def rows_for(
        self, keys_df: DataFrame, version: int | None = None, exact: bool = True
    ) -> DataFrame:
        """Return rows matching the key columns in ``keys_df`` as of ``version`` (default: latest).

        If ``exact`` is false, the result may include extra keys, each with all of its rows.
        """
        layers, bucket_ids = self._layers(version), None
        if (buckets := max((layer.buckets for layer in layers), default=1)) > 1:
            bucket_ids = [
                row[0]
                for row in keys_df.select(self._bucket(buckets)).distinct().collect()
            ]
        scans = [self._scan(layer, bucket_ids) for layer in layers]
        return self._visible(self._newest(scans, keys_df, exact))

    def shares_for(self, size_bytes: int) -> int:
        """Return a hash partition count such that each partition falls within a single bucket.

        Return 0 for a single-bucket table, which needs no particular partitioning.
        """
        buckets = self._buckets_for(size_bytes)
        return (
            max(buckets, 1 << (size_bytes // TARGET_PARTITION_BYTES).bit_length())
            if buckets > 1
            else 0
        )

    def replace_all(
        self, rows: DataFrame, expected_bytes: int = 0, dealt: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        Pass ``expected_bytes`` to bucket a large table on the first write and avoid a rewrite.
        Set ``dealt`` to skip the shuffle if ``rows`` is pre-partitioned with few buckets per task.
        """
        return self._publish(rows.select(*self._columns), [], expected_bytes, "", dealt)

    def upsert(
        self, rows: DataFrame, deleted: DataFrame | None = None, label: str = ""
    ) -> DataFrame:
        """Delete the keys in ``deleted``, upsert ``rows`` and return ``rows`` as stored."""
        changes = rows.select(*self._columns)
        if deleted is not None and self.exists():
            tombstones = deleted.select(*self._keys, F.lit(True).alias("_deleted"))
            changes = union_all([changes, tombstones])
        return self._publish(changes, self._layers(), 0, label)

    def _publish(
        self,
        rows: DataFrame,
        layers: list[Layer],
        size_bytes: int,
        label: str,
        dealt: bool = False,
    ) -> DataFrame:
        with self.versions.publish(label) as folder:
            new_layers = self._write(rows, f"{folder}/rows", size_bytes, dealt)
            if new_layers:
                layers = self._compacted(new_layers + layers, f"{folder}/merged")
            Folder(self._spark, folder).create(
                LAYER_MANIFEST_FILE, json.dumps(layers).encode()
            )
        return self._visible(self._newest([self._scan(layer) for layer in new_layers]))

    def _compacted(self, layers: list[Layer], path: str) -> list[Layer]:
        """Compact newer layers once they total an older one's size; rebucket an oversized layer."""
        cumulative_sizes = list(accumulate(layer.size for layer in layers))
        candidate_counts = [
            i + 1
            for i, layer in enumerate(layers)
            if cumulative_sizes[i] >= 2 * layer.size
        ]
        merge_count = max(
            (count for count in candidate_counts if count >= MIN_MERGED_LAYERS),
            default=1,
        )
        if (
            merge_count == 1
            and self._buckets_for(cumulative_sizes[0]) <= 2 * layers[0].buckets
        ):
            return layers
        merged = self._newest([self._scan(layer) for layer in layers[:merge_count]])
        if merge_count == len(layers):
            merged = self._visible(merged)
        return (
            self._write(merged, path, cumulative_sizes[merge_count - 1])
            + layers[merge_count:]
        )

    def _write(
        self, rows: DataFrame, path: str, size_bytes: int, dealt: bool = False
    ) -> list[Layer]:
        """Write ``rows`` and return a list with the new layer, omitting an empty unbucketed one."""
        buckets = self._buckets_for(size_bytes)
        bucketed = rows.withColumn("_bucket", self._bucket(buckets))
        balanced = (
            bucketed.hint("rebalance", "_bucket")
            if buckets > 1 and not dealt
            else bucketed
        )
        compression = "zstd" if buckets > 1 else None
        balanced.write.partitionBy("_bucket").parquet(path, compression=compression)
        folder = Folder(self._spark, path)
        if buckets == 1 and not folder.has("_bucket=0"):
            return []
        return [Layer(path.removeprefix(self._root), folder.size(), buckets)]

    def _buckets_for(self, size_bytes: int) -> int:
        """Return a power-of-two bucket count, so bucket IDs map to smaller layers by modulo."""
        return (
            min(1 << (size_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
            if self._bucket_by
            else 1
        )

    def _bucket(self, buckets: int) -> Column:
        keys = [
            F.col(name).cast(self._schema[name].dataType) for name in self._bucket_by
        ]
        return F.pmod(F.xxhash64(*keys), F.lit(buckets)) if buckets > 1 else F.lit(0)

    def _layers(self, version: int | None = None) -> list[Layer]:
        version = self.versions.latest() if version is None else version
        if not version:
            return []
        manifest = Folder(self._spark, self.versions.path(version)).read(
            LAYER_MANIFEST_FILE
        )
        return [Layer(*layer) for layer in json.loads(manifest)]

    def _scan(self, layer: Layer, bucket_ids: list[int] | None = None) -> DataFrame:
        paths = [path := self._root + layer.path]
        if bucket_ids is not None:
            bucket_dirs = sorted(
                {f"_bucket={bucket % layer.buckets}" for bucket in bucket_ids}
            )
            if len(bucket_dirs) < layer.buckets:
                paths = [
                    f"{path}/{name}"
                    for name in filter(Folder(self._spark, path).has, bucket_dirs)
                ]
        return self._spark.read.schema(self._schema).parquet(*paths).drop("_bucket")

    def _newest(
        self,
        scans: list[DataFrame],
        keys_df: DataFrame | None = None,
        exact: bool = False,
    ) -> DataFrame:
        """Return each key's rows from the first scan that contains it, including tombstones."""
        ranked_scans = [
            scan.withColumn("_age", F.lit(age)) for age, scan in enumerate(scans)
        ]
        rows = union_all(ranked_scans or [empty_df(self._spark, self._schema)])
        if ranked_scans and exact:
            rows = sparse_join(
                rows, keys_df.distinct(), keys_df.columns, "left_semi", keys_df
            )
        elif ranked_scans and keys_df is not None:
            rows = prefilter_by_keys(rows, keys_df)
        if self._keys and len(ranked_scans) > 1:
            newer_rows = union_all(ranked_scans[:-1])
            min_ages = newer_rows.groupBy(*self._keys).agg(
                F.min("_age").alias("_youngest")
            )
            # Most rows were never replaced, but a sparse join would recompute an exact lookup.
            join_fn = (
                lookup_join if exact else partial(sparse_join, lookup_keys=newer_rows)
            )
            rows = join_fn(rows, min_ages, self._keys).where(
                "coalesce(_youngest, _age) = _age"
            )
        return rows.select(*self._schema.names)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("_deleted").isNull()).select(*self._columns)
