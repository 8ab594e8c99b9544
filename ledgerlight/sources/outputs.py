"""Named, lasting outputs of the batch jobs.

Every write makes a new version in a folder of its own, and readers take the newest
finished one.  So a stopped run leaves the last good version in place.  Once a version is
finished, the earlier ones that this process wrote are removed.  Those of other processes
stay, since they may still be read; :meth:`Outputs.superseded` lists them for a clean-up.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.session import shared_folder, write_and_reload

_FINISHED = "_FINISHED"
#: Versions that this process made, and may remove, by the output's folder.
_MADE_HERE: dict[str, list[str]] = defaultdict(list)


class Outputs:
    """The outputs under one folder, which later sessions can read too."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def new_version(self, name: str) -> str:
        """A fresh folder for an output; readers see it once :meth:`finish` was called."""
        version = f"{self.folder}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        _MADE_HERE[f"{self.folder}/{name}"].append(version)
        return version

    def finish(self, version: str) -> None:
        """Let readers see a version, then remove the earlier ones of this process."""
        marker, files = self._path(f"{version}/{_FINISHED}")
        files.create(marker).close()
        made = _MADE_HERE[version.rsplit("/", 1)[0]]
        while made[0] != version:
            files.delete(self._path(made[0])[0], True)
            made.pop(0)

    def publish(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as the newest version of a table and return it read back.

        With ``partition_by`` each value of that column gets a folder of its own.
        """
        version = self.new_version(name)
        table = write_and_reload(df, version, partition_by)
        self.finish(version)
        return table

    def _versions(self, name: str) -> list[str]:
        """All versions of an output, the newest first."""
        root, files = self._path(f"{self.folder}/{name}")
        found = files.listStatus(root) if files.exists(root) else []
        return sorted((v.getPath().toString() for v in found), reverse=True)

    def newest(self, name: str) -> str:
        """The folder of the newest finished version."""
        for version in self._versions(name):
            marker, files = self._path(f"{version}/{_FINISHED}")
            if files.exists(marker):
                return version
        raise FileNotFoundError(f"no finished output {name} under {self.folder}")

    def superseded(self, name: str) -> list[str]:
        """Folders of versions older than the one that readers get."""
        newest = self.newest(name)
        return [version for version in self._versions(name) if version < newest]

    def read(self, name: str) -> DataFrame:
        """The newest finished version of a table."""
        return self.spark.read.parquet(self.newest(name))


def outputs_of(spark: SparkSession, data_dir: str) -> Outputs:
    """Outputs of the jobs over one data folder, kept in the session's shared folder."""
    source = data_dir.rstrip("/")
    return Outputs(spark, f"{shared_folder(spark)}/ledgerlight-outputs/{source.rsplit('/', 1)[-1]}-{crc32(source.encode()):08x}")
