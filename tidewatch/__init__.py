"""tidewatch: model monitoring on Spark.

Validate and profile feature tables, prepare features, train and score fraud
classifiers, measure data and prediction drift, attach late labels, detect
concept drift, trace lost accuracy to features and segments, and judge
candidate models from shadow and canary traffic.  Every operator takes and
returns DataFrames; column roles, thresholds and dates are arguments.

Layout:

* ``tidewatch.sources``   -- table readers, explicit schemas, idempotent sinks
* ``tidewatch.functions`` -- column expressions, severity bands, hashing,
  distributed prefix sums, special functions
* ``tidewatch.operators`` -- the monitoring operators (validation, features,
  drift, labels, evaluation, concept drift, root cause, training, rollout,
  operational logs)
* ``tidewatch.plans``     -- jobs bound to the fraud-monitoring tables
* ``tidewatch.streaming`` -- Structured Streaming versions of the online jobs
"""

__version__ = "0.1.0"
