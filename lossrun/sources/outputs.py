"""A job's output folder, with one subfolder per table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossrun.scale.concurrency import run_concurrently
from lossrun.sources.files import write_folder
from lossrun.sources.filesystem import SharedPath
from lossrun.sources.scratch import scratch_folder
from lossrun.sources.warehouse import Warehouse


@dataclass(frozen=True)
class OutputFolder:
    """Named tables under ``root``. Writes overwrite the table, so jobs are safe to rerun."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "OutputFolder":
        """An unused folder under ``spark.checkpoint.dir``."""
        return cls(spark, scratch_folder(spark, purpose))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written files."""
        return write_folder(df, self.path(name), file_format)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple Parquet tables concurrently."""
        writes = {name: partial(self.write, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table written by an earlier job or stage."""
        return self.spark.read.parquet(self.path(name))

    def require(self, names: Iterable[str]) -> None:
        """Raise ``FileNotFoundError`` unless every named table has a ``_SUCCESS`` marker."""
        markers = {
            name: SharedPath(self.spark, f"{self.path(name)}/_SUCCESS")
            for name in names
        }
        missing = [name for name, marker in markers.items() if not marker.exists()]
        if missing:
            raise FileNotFoundError(f"missing under {self.root}: {', '.join(missing)}")

    def warehouse(self, name: str) -> Warehouse:
        """Open the named warehouse at its latest committed version."""
        return Warehouse(self.spark, self.path(name))
