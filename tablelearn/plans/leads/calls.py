"""Call scheduling for open leads and lead updates from call outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.models.persistence import load_model, save_model
from tablelearn.operators.joins import update_join
from tablelearn.operators.ordering import number_rows
from tablelearn.plans.leads.scoring import (
    fit_penalised_model,
    read_model_leads,
    with_known_contact,
)
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import LEAD_CALLS, LEADS, read_table

CALLS_PER_DAY = 100


def latest_calls(calls: DataFrame) -> DataFrame:
    """Return each lead's latest call outcome and its number of rows in ``calls``.

    Calls are ordered by event time rather than arrival time, and a null timestamp sorts earliest. Also supports
    streaming DataFrames.
    """
    latest_call = F.max(F.struct("called_at", "call_id", "contact", "sale"))
    return (
        calls.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(latest_call.alias("last"), F.count("*").alias("calls"))
        .select(
            "lead_id",
            F.col("last.call_id").alias("last_call_id"),
            "last.contact",
            "last.sale",
            "calls",
        )
    )


def apply_call_outcomes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each called lead's ``contact`` and ``sale`` from its latest call. Publishes the full ``leads`` table."""
    outcomes = latest_calls(read_table(spark, input_dir, LEAD_CALLS)).drop("calls")
    updated = update_join(
        read_table(spark, input_dir, LEADS).distinct(), outcomes, "lead_id"
    )
    with publish(spark, output_dir) as run:
        return run.table("leads", updated).select(
            "lead_id", "company_name", "contact", "sale", "last_call_id"
        )


def build_call_lists(
    leads: DataFrame, model_dir: str, calls_per_day: int = CALLS_PER_DAY
) -> DataFrame:
    """Score open leads that have a phone number using a saved model and batch them by day, highest score first."""
    eligible_leads = with_known_contact(
        leads.filter(F.col("sale").isNull() & F.col("phone_number").isNotNull())
    )
    scored = load_model(leads.sparkSession, model_dir).predict(
        eligible_leads, "prob_sale"
    )
    call_list = scored.select("lead_id", "company_name", "phone_number", "prob_sale")
    return number_rows(call_list, [F.desc("prob_sale"), "lead_id"], "place").select(
        *call_list.columns,
        F.expr(f"(place - 1) div {calls_per_day:d} + 1").alias("call_day"),
        ((F.col("place") - 1) % calls_per_day + 1).cast("int").alias("slot"),
    )


def daily_call_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    calls_per_day: int = CALLS_PER_DAY,
) -> DataFrame:
    """Fit a model on all labelled leads and schedule calls to open leads. Publishes ``model`` and ``call_lists``."""
    leads = read_model_leads(spark, input_dir, "phone_number")
    with publish(spark, output_dir) as run:
        model_dir = f"{run.folder}/model"
        save_model(spark, fit_penalised_model(leads), model_dir)
        return run.table(
            "call_lists", build_call_lists(leads, model_dir, calls_per_day)
        )
