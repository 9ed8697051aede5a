"""Model tables saved step by step: one Parquet folder per step below a model folder,
``<model_dir>/<step_name>=<n>``. A later job can score with any saved step, and a
stopped fit can resume from the last one.

Each step is written by one Spark job, whose output commit makes it visible at once;
the step folder's ``_SUCCESS`` marker tells complete steps from interrupted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def step_path(model_dir: str, step_name: str, step: int | str) -> str:
    return f"{model_dir.rstrip('/')}/{step_name}={step}"


def save_step(df: DataFrame, model_dir: str, step_name: str, step: int) -> str:
    path = step_path(model_dir, step_name, step)
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def saved_steps(spark: SparkSession, model_dir: str, step_name: str) -> list[int]:
    """Numbers of all completely saved steps in order; none if the folder does not exist."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(step_path(model_dir, step_name, "*") + "/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def last_step(spark: SparkSession, model_dir: str, step_name: str) -> int | None:
    """The highest completely saved step number, or None when nothing is saved."""
    return max(saved_steps(spark, model_dir, step_name), default=None)


def load_step(spark: SparkSession, model_dir: str, step_name: str, step: int) -> DataFrame:
    return spark.read.parquet(step_path(model_dir, step_name, step))


class StepWriter:
    """Saves model steps on a background thread, so writing step r overlaps the
    computation of step r + 1. ``close()`` waits for every save and re-raises the
    first failure; a step is only complete once its folder has a commit marker."""

    def __init__(self, model_dir: str | None, step_name: str):
        from concurrent.futures import ThreadPoolExecutor

        self.model_dir = model_dir
        self.step_name = step_name
        self._pool = ThreadPoolExecutor(max_workers=1) if model_dir is not None else None
        self._pending = []

    def save(self, df: DataFrame, step: int) -> None:
        if self._pool is None:
            return
        self._pending.append(self._pool.submit(save_step, df, self.model_dir, self.step_name, step))

    def close(self) -> None:
        if self._pool is None:
            return
        try:
            for future in self._pending:
                future.result()
        finally:
            self._pool.shutdown(wait=True)
