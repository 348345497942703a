"""Courses of care: what happened to a patient before, after and alongside something else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinical_lake.functions.values import seconds_of_day, whole_days_between
from clinical_lake.operators.timeline import count_overlaps, nearest_facts
from clinical_lake.plans.risk import critical_lab_values, lab_bounds
from clinical_lake.settings import KEY_LAB_TESTS

DAY_SECONDS = 86_400
# Length of the stretches into which a busy patient's timeline is cut.
STRETCH_DAYS = 90
# Stands for the end of an order that is still running.
STILL_RUNNING = 2**31 - 1


def day_number(date: Column) -> Column:
    return F.unix_date(F.to_date(date))


def second_number(date: Column) -> Column:
    """Seconds since 1970 of a wall-clock time, whatever the session time zone."""
    return day_number(date).cast("long") * DAY_SECONDS + seconds_of_day(date)


def drug_name(medication_name: Column) -> Column:
    """Lower-cased name without its dose: 'Metformin 500 mg' is 'metformin'."""
    return F.regexp_replace(F.lower(medication_name), r"(?s) [0-9].*$", "")


def _one_result_per_time(labs: DataFrame) -> DataFrame:
    """Usable values, one per patient, test and time: of several the one with the larger id, a null id losing."""
    usable = labs.dropna(subset=["patient_id", "test_name", "test_value", "collection_date"])
    last = F.max(F.struct(F.col("lab_result_id").isNotNull(), "lab_result_id", "test_value"))
    return usable.groupBy("patient_id", "test_name", "collection_date").agg(last["test_value"].alias("test_value"))


def medication_lab_response(medications: DataFrame, labs: DataFrame, window_days: int = 180) -> DataFrame:
    """Per drug and key lab test, mean values shortly before and after patients start the drug.

    Before is the latest value up to the start day, after the earliest one from the next day on,
    each at most `window_days` away. Only orders with both count.
    """
    orders = medications.dropna(subset=["patient_id", "medication_name", "start_date"]).select(
        "patient_id", drug_name(F.col("medication_name")).alias("drug"), day_number(F.col("start_date")).alias("day"),
        F.explode(F.array(*map(F.lit, KEY_LAB_TESTS))).alias("test_name"),
    )
    values = _one_result_per_time(labs.where(F.col("test_name").isin(*KEY_LAB_TESTS)))
    moment = F.struct("collection_date", "test_value")
    by_day = values.groupBy("patient_id", "test_name", day_number(F.col("collection_date")).alias("day")).agg(
        F.min(moment).alias("first"), F.max(moment).alias("last")
    )
    facts = by_day.select("patient_id", "test_name", "day", F.struct("day", "first", "last").alias("fact"))
    near = nearest_facts(orders, facts, ["patient_id", "test_name"], "day", STRETCH_DAYS)
    counted = near.where(
        (F.col("before.day") >= F.col("day") - window_days) & (F.col("after.day") <= F.col("day") + window_days)
    ).select("drug", "test_name", F.col("before.last.test_value").alias("old"), F.col("after.first.test_value").alias("new"))
    return counted.groupBy("drug", "test_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("old").alias("mean_before"),
        F.avg("new").alias("mean_after"),
        F.avg(F.col("new") - F.col("old")).alias("mean_change"),
    )


def critical_result_follow_up(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Each critical lab result with the next value of the same patient and test, if there is one."""
    critical = critical_lab_values(labs, lab_ranges).dropna(subset=["patient_id", "collection_date"])
    questions = critical.select(
        "lab_result_id", "patient_id", "test_name", "test_value", "collection_date", second_number(F.col("collection_date")).alias("second")
    )
    second = second_number(F.col("collection_date")).alias("second")
    facts = _one_result_per_time(labs).select(
        "patient_id", "test_name", second, F.struct(second, "collection_date", "test_value").alias("fact")
    )
    near = nearest_facts(questions, facts, ["patient_id", "test_name"], "second", STRETCH_DAYS * DAY_SECONDS)
    value = F.col("after.test_value")
    return near.join(lab_bounds(lab_ranges), "test_name").select(
        "lab_result_id", "patient_id", "test_name", "test_value", "collection_date",
        F.col("after.collection_date").alias("follow_up_date"),
        value.alias("follow_up_value"),
        whole_days_between(F.col("collection_date"), F.col("after.collection_date")).cast("int").alias("days_to_follow_up"),
        ((value >= F.col("critical_low")) & (value <= F.col("critical_high"))).alias("back_in_bounds"),
    )


def medication_overlap(medications: DataFrame) -> DataFrame:
    """Active orders that share a day with another active order of the patient, with how many do."""
    orders = medications.where("status = 'active'").dropna(subset=["patient_id", "start_date"]).select(
        "medication_id", "patient_id", drug_name(F.col("medication_name")).alias("drug"),
        F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date"),
        day_number(F.col("start_date")).alias("first_day"),
        F.coalesce(day_number(F.col("end_date")), F.lit(STILL_RUNNING)).alias("last_day"),
    ).where("first_day <= last_day")
    met = count_overlaps(orders, ["patient_id"], "first_day", "last_day", "overlapping_orders")
    met = count_overlaps(met, ["patient_id", "drug"], "first_day", "last_day", "same_drug_orders")
    return met.where("overlapping_orders > 0").drop("first_day", "last_day")


def care_episodes(dated: dict[str, tuple[DataFrame, str]], gap_days: int = 30) -> DataFrame:
    """Episodes of care: a patient's records of all feeds, split where more than `gap_days` lie between two.

    `dated` maps the name of each count to a table and its date column. Records are counted per
    patient and day before the days are put in order, so a patient costs one row per day.
    """
    events = None
    for name, (table, date) in dated.items():
        rows = table.dropna(subset=["patient_id", date]).select("patient_id", F.to_date(date).alias("day"), F.lit(name).alias("feed"))
        events = rows if events is None else events.unionByName(rows)
    counts = [F.count_if(F.col("feed") == name).alias(name) for name in dated]
    days = events.groupBy("patient_id", "day").agg(F.count(F.lit(1)).alias("event_count"), *counts)
    in_order = Window.partitionBy("patient_id").orderBy("day")
    opens = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap_days, F.lit(True))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("episode_number", F.sum("opens").over(in_order).cast("int"))
    return numbered.groupBy("patient_id", "episode_number").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), *[F.sum(c).alias(c) for c in ("event_count", *dated)]
    )


def readmission_intervals(visits: DataFrame) -> DataFrame:
    """Days from each discharge to the patient's next admission.

    `visits` has patient_id, admission_date and discharge_date, one row per record sent. Records of
    one patient and admission day form one stay; its discharge is the latest one not before the
    admission. The next admission is later than the stay's own and not before its discharge.
    """
    day = lambda c: F.to_date(c).alias(c)
    sent = visits.dropna(subset=["patient_id", "admission_date"]).select("patient_id", day("admission_date"), day("discharge_date"))
    left = F.max(F.when(F.col("discharge_date") >= F.col("admission_date"), F.col("discharge_date")))
    stays = sent.groupBy("patient_id", "admission_date").agg(left.alias("discharge_date"))
    admitted = day_number(F.col("admission_date"))
    # Later than this day means later than the admission and not before the discharge.
    last_out = F.greatest(admitted, day_number(F.col("discharge_date")) - 1)
    questions = stays.where("discharge_date IS NOT NULL").withColumn("day", last_out)
    facts = stays.select("patient_id", admitted.alias("day"), F.struct(admitted.alias("day"), "admission_date").alias("fact"))
    near = nearest_facts(questions, facts, ["patient_id"], "day", 4 * STRETCH_DAYS).where("after IS NOT NULL")
    next_date = F.col("after.admission_date")
    return near.select(
        "patient_id", "admission_date", "discharge_date", next_date.alias("next_admission_date"),
        F.datediff(next_date, "discharge_date").alias("days_between"),
    )
