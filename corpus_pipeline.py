"""Pipeline from raw documents to packed training sequences, materializing one table per stage."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm import stages
from tickframe.llm.corpus import read_table
from tickframe.runtime import materialize, scratch_tables

PIPELINE_STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("line_dedup", stages.drop_repeated_lines),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("best_fit_packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``PIPELINE_STAGES`` to the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in shared storage and read by the next stage, so
    losing an executor recomputes only part of one stage. Only the final table is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = PIPELINE_STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
