"""Incremental streaming jobs over append-only input tables.

Each call processes the available files and returns the cumulative result. Rerunning with the same ``output_dir``,
including after a crash, resumes from the checkpoint with exactly-once semantics. Results do not depend on
arrival order or micro-batch boundaries. Downstream jobs read the keyed output tables with
``KeyedTable.open(spark, output_dir).read()``.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.numeric import argmax_label, is_finite
from tablelearn.models.naive_bayes import NaiveBayes
from tablelearn.models.persistence import load_model, save_model
from tablelearn.operators.metrics import hit_ratio
from tablelearn.operators.target_encoding import group_means
from tablelearn.plans.flowers.species import fit_species_model
from tablelearn.plans.incomes.persons import GEO_LEVELS
from tablelearn.plans.leads.calls import latest_calls
from tablelearn.plans.leads.files import sort_out_lines
from tablelearn.plans.stairs.scoring import with_network_score
from tablelearn.plans.titles.categories import LAPLACE
from tablelearn.plans.titles.terms import tokenize_titles, read_titles
from tablelearn.runtime import scratch_folder, small_table, repartition_if_few_files
from tablelearn.sources.filesystem import exists
from tablelearn.sources.outputs import current_run, publish
from tablelearn.sources.tables import (
    FLOWERS,
    INCOMES,
    JOB_TITLES,
    LEAD_CALLS,
    LEAD_LINES,
    LEADS,
    STAIR_IMAGES,
    is_test,
    is_train,
    read_table,
    stream_table,
)
from tablelearn.streaming.sinks import (
    KeyedTable,
    append_idempotent,
    run_available_now,
    maintain_aggregate,
)


def stream_call_upserts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each lead's latest call outcome and call count into the ``last_calls`` table."""
    calls = (
        stream_table(spark, input_dir, LEAD_CALLS)
        .drop("received_at")
        .dropDuplicates(["call_id"])
    )
    return maintain_aggregate(
        latest_calls(calls),
        ["lead_id"],
        output_dir or scratch_folder(spark),
        "last_calls",
    )


def stream_daily_hit_ratio(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the call count, sale count and hit ratio per call date in the ``daily_hit_ratio`` table."""
    calls = stream_table(spark, input_dir, LEAD_CALLS).dropna(subset="called_at")
    calls = calls.select(
        "call_id", F.to_date("called_at").alias("call_date"), "sale"
    ).dropDuplicates(["call_id"])
    daily_stats = hit_ratio(calls, "sale", by=["call_date"]).withColumnsRenamed(
        {"samples": "calls", "hits": "sold"}
    )
    return maintain_aggregate(
        daily_stats,
        ["call_date"],
        output_dir or scratch_folder(spark),
        "daily_hit_ratio",
    )


def stream_income_means(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the training row count and mean income per city, region and country in the ``level_means`` table."""
    train_df = stream_table(spark, input_dir, INCOMES).filter(
        is_train() & is_finite("income")
    )
    means = group_means(train_df.dropDuplicates(["person_id"]), GEO_LEVELS, "income")
    means = means.select(
        "level",
        "level_id",
        F.col("rows").alias("persons"),
        F.col("mean").alias("mean_income"),
    )
    return maintain_aggregate(
        means, ["level", "level_id"], output_dir or scratch_folder(spark), "level_means"
    )


def stream_lead_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid record for each ingested lead into the ``leads`` table.

    Malformed lines are written with their rejection reason to the ``lines`` table in the ``quarantine`` subdirectory.
    """
    output_dir = output_dir or scratch_folder(spark)
    line_keys = ["file_id", "line_no"]
    lead_fields = [f"{name} {sql_type}" for name, sql_type in LEADS.file_types.items()]
    lead_schema = ", ".join([*lead_fields, "file_id bigint", "line_no bigint"])
    leads = KeyedTable(
        spark, output_dir, "leads", lead_schema, ["lead_id"], version=line_keys
    )
    quarantine = KeyedTable(
        spark,
        f"{output_dir}/quarantine",
        "lines",
        f"{LEAD_LINES.schema}, reason string",
        line_keys,
    )

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        for table, df in zip(
            (leads, quarantine),
            sort_out_lines(repartition_if_few_files(lines, *line_keys)),
        ):
            table.upsert(df, batch_id)

    run_available_now(
        spark,
        stream_table(spark, input_dir, LEAD_LINES).writeStream.foreachBatch(
            upsert_batch
        ),
        output_dir,
    )
    quarantine.compact()
    return leads.compact().read()


def stream_classify_titles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify unlabelled titles as they arrive, appending each exactly once to ``predictions.parquet``.

    The first run fits the model on the labelled titles and saves it to the ``model`` subdirectory; all runs load it.
    """
    output_dir = output_dir or scratch_folder(spark)
    path = f"{output_dir}/predictions.parquet"

    def fit_model() -> NaiveBayes:
        return NaiveBayes.fit(
            read_titles(spark, input_dir).dropna(subset="job_category"),
            "terms",
            "job_category",
        )

    model = _load_or_fit_model(spark, output_dir, fit_model)

    def classify_batch(titles: DataFrame, batch_id: int) -> None:
        scored = model.predict(titles, ["title_id"], "terms", [LAPLACE])
        probability = F.array_max("posterior").alias("probability")
        append_idempotent(
            scored.select("title_id", "predicted", probability), path, batch_id
        )

    unlabelled = tokenize_titles(stream_table(spark, input_dir, JOB_TITLES)).filter(
        F.col("job_category").isNull()
    )
    run_available_now(
        spark, unlabelled.writeStream.foreachBatch(classify_batch), output_dir
    )
    schema = "title_id bigint, predicted string, probability double"
    if not exists(spark, path):
        return small_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def stream_score_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score images with the two-unit network as they arrive, appending each exactly once to ``scores.parquet``."""
    output_dir = output_dir or scratch_folder(spark)
    path = f"{output_dir}/scores.parquet"
    scored = with_network_score(stream_table(spark, input_dir, STAIR_IMAGES))
    scored = scored.select("image_id", "prob_stairs", "predicted_stairs")
    run_available_now(
        spark, scored.writeStream.format("parquet").option("path", path), output_dir
    )
    return spark.read.schema(scored.schema).parquet(path)


def stream_classify_flowers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify test and unlabelled flowers as they arrive, appending each exactly once to ``predictions.parquet``.

    The first run fits the model and saves it to the ``model`` subdirectory; all runs load it. ``probabilities`` has
    one entry per training species, in code point order.
    """
    output_dir = output_dir or scratch_folder(spark)
    path = f"{output_dir}/predictions.parquet"

    def fit_model() -> dict:
        return dict(
            zip(
                ("trees", "species"),
                fit_species_model(read_table(spark, input_dir, FLOWERS)),
            )
        )

    model = _load_or_fit_model(spark, output_dir, fit_model)
    flowers = stream_table(spark, input_dir, FLOWERS).filter(
        is_test() | F.col("species").isNull()
    )
    prediction = argmax_label(
        [F.col("probabilities")[i] for i in range(len(model["species"]))],
        model["species"],
    )
    scored = model["trees"].predict(flowers, "probabilities")
    scored = scored.select(
        "flower_id", "species", prediction.alias("predicted"), "probabilities"
    )
    run_available_now(
        spark, scored.writeStream.format("parquet").option("path", path), output_dir
    )
    return spark.read.schema(scored.schema).parquet(path)


def _load_or_fit_model(
    spark: SparkSession, output_dir: str, fit_model: Callable[[], object]
) -> Any:
    """Load the model from the ``model`` subdirectory, fitting and publishing it first if none exists."""
    model_dir = f"{output_dir}/model"
    if current_run(spark, model_dir) is None:
        with publish(spark, model_dir) as run:
            save_model(spark, fit_model(), run.folder)
    return load_model(spark, current_run(spark, model_dir))
