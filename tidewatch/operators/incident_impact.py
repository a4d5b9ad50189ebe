"""What incidents cost: the traffic that a faulty version served meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import safe_div
from tidewatch.functions.timelines import totals_before

COUNTS = ["predictions", "labelled", "missed_fraud", "false_alarms", "missed_amount"]
EXACT = "decimal(38,6)"


def incident_impact(incidents: DataFrame, served: DataFrame, segments: list[str]) -> DataFrame:
    """Traffic, missed fraud and false alarms of each incident, as a whole
    (field and value ``ALL``) and by the values of each of ``segments``.

    ``served`` holds a version's predictions with their latest label, their
    ``transaction_amount`` and the segment columns.  An incident covers the time
    from ``opened_at`` up to ``resolved_at``, or everything since if that is null;
    a prediction counts in every incident that covers it.  An incident without
    traffic keeps its row ``ALL``.  Null segment values get no row.

    Incidents and predictions are never paired: an incident reads the running
    totals of its version at its end and takes off those at its start."""
    wrong, fraud = F.coalesce("is_error", F.lit(False)), F.coalesce(F.col("actual_label") >= 0.5, F.lit(False))
    missed = wrong & fraud
    counts = [F.lit(1).alias("predictions"), F.col("actual_label").isNotNull().cast("int").alias("labelled"), missed.cast("int").alias("missed_fraud"),
              (wrong & ~fraud).cast("int").alias("false_alarms"), F.when(missed, F.col("transaction_amount").try_cast(EXACT)).alias("missed_amount")]
    groups = F.array(F.struct(F.lit("ALL").alias("field"), F.lit("ALL").alias("value")),
                     *[F.struct(F.lit(s).alias("field"), F.col(s).alias("value")) for s in segments])
    affected = served.join(incidents.select("model_version_id").distinct(), "model_version_id", "left_semi")
    traffic = affected.select("model_version_id", F.col("created_at").alias("at"), *counts, F.inline(groups)).where("value is not null")

    values = traffic.select("model_version_id", "field", "value").distinct()
    whole = incidents.select("model_version_id", F.lit("ALL").alias("field"), F.lit("ALL").alias("value")).distinct()
    end = F.coalesce("resolved_at", F.lit("9999-12-31").cast("timestamp"))
    edges = F.array(F.struct(F.col("opened_at").alias("at"), F.lit(-1).alias("sign")), F.struct(F.greatest(end, "opened_at").alias("at"), F.lit(1).alias("sign")))
    asked = (incidents.select("model_version_id", F.col("id").alias("incident_id"), F.inline(edges))
             .join(values.union(whole).distinct(), "model_version_id"))

    key = ["model_version_id", "field", "value"]
    seen = totals_before(traffic.unionByName(asked, allowMissingColumns=True), key, "at", COUNTS, span_seconds=60)
    found = seen.where("incident_id is not null").groupBy("incident_id", "field", "value").agg(
        *[F.sum(F.col("sign") * F.col(f"before_{c}")).alias(c) for c in COUNTS])
    total = found.where("field = 'ALL'").select("incident_id", F.col("predictions").alias("total"))
    return (found.where("predictions > 0 or field = 'ALL'").join(total, "incident_id")
            .select("incident_id", "field", "value", "predictions", F.round(safe_div(F.col("predictions"), F.col("total"), None), 4).alias("share"),
                    "labelled", "missed_fraud", "false_alarms", F.col("missed_amount").cast("double").alias("missed_amount")))
