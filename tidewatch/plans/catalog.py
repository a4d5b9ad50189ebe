"""Roles, contracts and dates of the fraud-monitoring tables.

The operators take all of these as arguments; this module holds the values
for the card-fraud tables (transaction feed, prediction log, label feedback,
registry and operational logs) so that the jobs in ``tidewatch.plans`` agree.
"""

from pyspark.sql import types as T

# The twelve model features, in feature-column order.
FEATURES = [
    "transaction_amount", "transaction_hour", "merchant_category", "device_type",
    "device_age_days", "region", "account_age_days", "transactions_last_24h",
    "average_transaction_amount", "distance_from_home", "international_transaction",
    "failed_transactions_last_24h",
]
NUMERIC = [
    "transaction_amount", "transaction_hour", "device_age_days", "account_age_days",
    "transactions_last_24h", "average_transaction_amount", "distance_from_home",
    "international_transaction", "failed_transactions_last_24h",
]
CATEGORICAL = ["merchant_category", "device_type", "region"]
LABEL = "is_fraud"
NON_FEATURES = ["is_fraud", "txn_id", "event_time", "account_id"]
# Columns that are labels, never features, wherever both sides carry them.
LABEL_COLUMNS = ["target", "label", "Class", "is_fraud"]

# Allowed category values; the last three of merchants and regions appear
# only after drift.
MERCHANTS = ["retail", "electronics", "travel", "food", "online", "luxury",
             "entertainment", "utilities", "crypto_exchange", "p2p_gambling",
             "high_tier_giftcards"]
DEVICES = ["mobile_ios", "mobile_android", "desktop_mac", "desktop_windows",
           "tablet", "unknown"]
REGIONS = ["north_america", "europe", "asia_pacific", "latin_america", "middle_east",
           "africa", "offshore_island", "metaverse_virtual", "unknown_proxy_region"]
NEW_MERCHANTS = ["crypto_exchange", "p2p_gambling", "high_tier_giftcards"]
NEW_REGIONS = ["offshore_island", "metaverse_virtual", "unknown_proxy_region"]
MOBILE_DEVICES = ["mobile_ios", "mobile_android"]

NON_NEGATIVE = ["transaction_amount", "device_age_days", "account_age_days",
                "average_transaction_amount", "distance_from_home",
                "transactions_last_24h", "failed_transactions_last_24h"]
BINARY = ["international_transaction", "is_fraud"]

# The feature contract of the transaction feed.
CONTRACT = {
    "required": FEATURES + [LABEL],
    "non_negative": NON_NEGATIVE,
    "ranges": {"transaction_hour": (0, 23)},
    "binary": BINARY,
    "allowed": {"merchant_category": MERCHANTS, "device_type": DEVICES,
                "region": REGIONS},
}

# Dates of the monitoring span (UTC).
SPAN_START = "2026-03-02"
DRIFT_START = "2026-03-30"
SPAN_END = "2026-04-27"
FIRST_WEEK = ("2026-03-02", "2026-03-09")
LAST_WEEK = ("2026-04-20", "2026-04-27")
LAST_REPORT_DAY = "2026-04-26"

LIVE_ROUTES = ["production", "canary"]
CANDIDATE_ROUTES = ["canary", "shadow"]

FEATURE_TYPES = {c: ("string" if c in CATEGORICAL else "double") for c in FEATURES}

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in CATEGORICAL else T.DoubleType(), True)
     for c in FEATURES] + [T.StructField("amount", T.DoubleType(), True)])
