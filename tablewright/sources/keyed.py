"""A persistent table with one row per key, where upsert cost is roughly proportional to the rows changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.names import quote
from tablewright.sources.files import ManagedFolder
from tablewright.sources.tables import BatchCommitLog
from tablewright.sources.workspace import unique_name

LAYER_GROWTH_FACTOR = 4
MIN_LAYER_ROWS = 1000


class KeyedTable:
    """A merge-on-read catalog view ``name`` that returns the latest row per key from Parquet layers under ``folder``.

    Each upsert writes a new layer, which is compacted with the previous one unless that is several times larger.
    Rewrites per row and layers per read therefore both grow logarithmically; a small table has a single layer.
    The view is updated atomically, so readers never see a partial upsert. Compacted layers written by this run are
    deleted one upsert later, giving in-flight reads time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema
        self.keys = [quote(key) for key in keys]
        self.journal = BatchCommitLog(spark, f"{folder}/journal")
        self.own = ManagedFolder(spark, f"{folder}/layers")
        # Maps each layer's path to its row count, oldest first.
        self.layers: dict[str, int] = (
            self.journal.last_note["layers"] if self.journal.n_batches else {}
        )
        self.merged_away: list[str] = []
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {self._newest_rows(list(self.layers))}"
        )

    def update(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, whose keys must be unique. Replaying the last upsert is idempotent."""
        path, n_rows = self._write(updates_df)
        if not n_rows:
            self.own.remove(path)
            return
        layers, paths_to_merge = dict(self.layers), []
        while layers and next(reversed(layers.values())) <= max(
            LAYER_GROWTH_FACTOR * n_rows, MIN_LAYER_ROWS
        ):
            prev_path, n_prev_rows = layers.popitem()
            paths_to_merge = [prev_path, *paths_to_merge]
            n_rows = n_rows + n_prev_rows
        if paths_to_merge:
            unmerged_path, (path, n_rows) = path, self._write(
                self.spark.sql(self._newest_rows([*paths_to_merge, path]))
            )
            self.own.remove(unmerged_path)

        self.layers = layers | {path: n_rows}
        self.journal.append({}, {"layers": self.layers})
        self.spark.sql(
            f"ALTER VIEW {self.name} AS {self._newest_rows(list(self.layers))}"
        )
        for stale_path in self.merged_away:
            self.own.remove(stale_path)
        self.merged_away = paths_to_merge

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        path = f"{self.own.path}/{unique_name('layer')}"
        rows.hint("rebalance").write.parquet(path)
        return path, self.spark.read.schema(self.schema).parquet(path).count()

    def _newest_rows(self, paths: list[str]) -> str:
        """Build the query for the latest row per key across layers, as SQL text for use in a view definition."""
        if not paths:
            null_cols = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote(field.name)}"
                for field in self.schema
            ]
            return f"SELECT {', '.join(null_cols)} WHERE false"
        columns = ", ".join(map(quote, self.schema.names))
        keys = ", ".join(self.keys)
        join_condition = " AND ".join(
            f"layer.{key} <=> newer.{key}" for key in self.keys
        )
        sources = [f"parquet.{quote(path)}" for path in paths]
        layer_queries = []
        for next_index, source in enumerate(sources, start=1):
            newer_keys = " UNION ALL ".join(
                f"SELECT {keys} FROM {newer_source}"
                for newer_source in sources[next_index:]
            )
            anti_join = (
                f" ANTI JOIN ({newer_keys}) newer ON {join_condition}"
                if newer_keys
                else ""
            )
            layer_queries.append(f"SELECT {columns} FROM {source} layer{anti_join}")
        return " UNION ALL ".join(layer_queries)
