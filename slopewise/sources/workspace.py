"""Manage a job's output directory."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from slopewise.runtime import shared_folder
from slopewise.sources.files import Folder
from slopewise.sources.store import AreaMap, StoredTable

_SETTINGS_FILE = "_settings.txt"
_FINISHED_FILE = "_finished.txt"


class Workspace:
    """Named result tables under `output_dir` (default: a new path in the checkpoint directory)."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.path = str(
            output_dir or f"{shared_folder(spark)}/slopewise-{uuid.uuid4().hex}"
        )

    def table(
        self, name: str, key: Sequence[str] = (), sorted_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return a handle to the table `name`, which need not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", key, sorted_by)

    def area_map(self, name: str, order: Sequence[str] = ()) -> AreaMap:
        """Return a handle to the table `name`, keyed by study area."""
        return AreaMap(self.spark, f"{self.path}/{name}", order)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table `name` with `df` and return it read back from storage."""
        return self.table(name).replace(df)

    def rebuild(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build and write the table even if it exists. Can be called in place of `stage`."""
        return self.write(name, build_fn())

    def stage(
        self, table: str | StoredTable, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table, building and writing it first if no earlier run has committed it."""
        if isinstance(table, str):
            table = self.table(table)
        return table.read() if table.exists() else table.replace(build_fn())

    def folder_stage(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Like `stage` for plain files: return the path of a directory fully written by `write_fn`.

        Each attempt gets a new directory under `name`, so partial output is never read.
        """
        folder = Folder(self.spark, f"{self.path}/{name}")
        if not folder.is_file(_FINISHED_FILE):
            last_attempt = next(folder.last_names("attempt-*"), "0").removeprefix(
                "attempt-"
            )
            attempt_dir = f"attempt-{int(last_attempt) + 1:04}"
            write_fn(f"{folder.path}/{attempt_dir}")
            folder.create_text(_FINISHED_FILE, attempt_dir)
        return f"{folder.path}/{folder.read_text(_FINISHED_FILE)}"

    def pin_settings(self, **settings: object) -> None:
        """Record a resumable job's settings, and raise if it is resumed with different ones."""
        text = "".join(
            f"{name} = {value!r}\n" for name, value in sorted(settings.items())
        )
        folder = Folder(self.spark, self.path)
        if not folder.is_file(_SETTINGS_FILE):
            folder.create_text(_SETTINGS_FILE, text)
        elif folder.read_text(_SETTINGS_FILE) != text:
            raise ValueError(f"{self.path} holds a run with other settings or inputs")
