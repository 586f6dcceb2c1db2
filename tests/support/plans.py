"""Helpers for inspecting a job's physical plans, including those of intermediate writes."""

import io
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, SparkSession

_JOB = "recorded.job"


def get_plan_text(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def count_output_rows(df: DataFrame, operator_name: str) -> list[int]:
    """Execute ``df`` and return each matching operator's output row count. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    matching_nodes = (node for node in nodes if operator_name in node.nodeName())
    return [node.metrics().apply("numOutputRows").value() for node in matching_nodes]


def get_global_sort_keys(plan_text: str) -> set[str]:
    """Return the leading key of every single-partition sort."""
    return set(re.findall(r"Sort \[(\w+).*\n.*Exchange SinglePartition", plan_text))


@contextmanager
def plan_recorder(spark: SparkSession) -> Iterator[Callable]:
    """Yield a thread-safe function that runs a job and returns its result and all its plans."""
    df_class = type(spark.range(0))
    plans_by_job = defaultdict(list)
    original_write = df_class.write

    def record_and_write(df: DataFrame):
        if job_key := spark.sparkContext.getLocalProperty(_JOB):
            plans_by_job[job_key].append(get_plan_text(df))
        return original_write.fget(df)

    def run_job(job: Callable, folder: str) -> tuple[DataFrame, str]:
        spark.sparkContext.setLocalProperty(_JOB, job_key := f"{id(job)} {folder}")
        result_df = job(spark, folder)
        return result_df, "".join([*plans_by_job[job_key], get_plan_text(result_df)])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(record_and_write))
        yield run_job
