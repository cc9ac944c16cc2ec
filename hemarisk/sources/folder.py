"""Locate and read the input tables in a data directory."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk import __version__
from hemarisk.cluster import union_all
from hemarisk.sources import files
from hemarisk.sources.csv_files import read_csv
from hemarisk.sources.schemas import COHORT_TABLES, COHORTS, require_columns
from hemarisk.sources.store import KeyedTable, Table

# Subdirectories used by cohort exports.
SUBFOLDERS = ("", "data/", "X_train/", "X_test/")

# Table aliases in priority order. The first is the copy maintained by a merge job.
TABLE_ALIASES = {
    "target_train": ("current_outcomes", "target_train", "Y_train"),
    "clinical_test": ("current_patients", "clinical_test"),
}


class DataFolder:
    """Resolves each table to `NAME.parquet`, a table stored by an earlier job, or `NAME.csv`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def find(self, name: str) -> str | None:
        candidates = product(
            SUBFOLDERS, TABLE_ALIASES.get(name, [name]), (".parquet", "", ".csv")
        )
        return files.find_first_existing(
            self.spark, self.folder, map("".join, candidates)
        )

    def locate(self, name: str) -> str:
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds neither {name}.parquet nor {name}.csv"
            )
        return path

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def clinical(self, cohort: str = "train") -> DataFrame:
        patients = self.table(f"clinical_{cohort}")
        if "center" in patients.columns:
            return patients
        return patients.withColumn("center", F.lit(None).cast("string"))

    def mutations(self, cohort: str = "train") -> DataFrame:
        return self.table(f"molecular_{cohort}")

    def outcomes(self) -> DataFrame:
        return self.table("target_train")

    def fingerprint(self) -> str:
        """Hash the training file metadata and library version so resumed runs detect changes."""
        paths = filter(
            None, (self.find(name) for name in COHORT_TABLES if "train" in name)
        )
        file_stats = [
            (path, files.get_size_and_mtime(self.spark, path)) for path in paths
        ]
        return hashlib.sha256(repr((__version__, file_stats)).encode()).hexdigest()[:16]

    def _read(self, name: str) -> DataFrame:
        path = self.locate(name)
        fields = COHORT_TABLES.get(name, ())
        if path.endswith(".csv"):
            return read_csv(self.spark, path, fields)
        if path.endswith(".parquet"):
            df = self.spark.read.parquet(path)
        elif path.rpartition("/")[2].startswith("current_"):
            df = (
                KeyedTable(self.spark, path, ["id"])
                .read()
                .select([f.name for f in fields])
            )
        else:
            df = Table(self.spark, path).read()
        require_columns(df.columns, fields, path)
        return df


def union_cohorts(build_df: Callable[[str], DataFrame]) -> DataFrame:
    """Union the DataFrames built for the train and test cohorts, with a leading `cohort` column."""
    return union_all(
        build_df(name).select(F.lit(name).alias("cohort"), "*") for name in COHORTS
    )
