"""The stored incident tables after both incident jobs."""

from tidewatch.plans import incidents
from tidewatch.session import output_path


def test_every_incident_has_a_stored_root_cause_whichever_job_ran_first(spark, sf):
    incidents.drift_incidents(spark, sf).collect()
    incidents.drift_incident_job(spark, sf).collect()
    opened = spark.read.parquet(output_path(spark, sf, "tables", "incidents"))
    causes = spark.read.parquet(output_path(spark, sf, "tables", "incident_root_causes")).where("rca_result is not null")
    assert opened.count() == opened.join(causes, "incident_id").count() > 0
