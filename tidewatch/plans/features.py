"""Feature preparation jobs over the transaction feed and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import ts_lit
from tidewatch.operators import features as FE
from tidewatch.operators.account_history import account_history
from tidewatch.plans import catalog as C
from tidewatch.plans import data as PDATA
from tidewatch.sources.tables import read_table

SEED = 42


def valid_feed(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the feed that pass the contract, each distinct row once."""
    return PDATA.valid_rows(PDATA.feed(spark, root))


def split_rows(valid: DataFrame, seed: int = SEED) -> DataFrame:
    """Valid rows with their stratified split."""
    s = FE.stratified_split(valid, C.LABEL, "txn_id", seed=seed).select("txn_id", "split")
    return valid.join(s, "txn_id")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """70/15/15 split of the valid feed within each fraud class."""
    return FE.stratified_split(valid_feed(spark, root), C.LABEL, "txn_id", seed=SEED)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features standardised with train-only statistics."""
    rows = split_rows(valid_feed(spark, root))
    scaler = FE.fit_scaler(rows.filter(F.col("split") == "train"), C.NUMERIC)
    return FE.standard_scale(rows, scaler, ["txn_id", "split"], C.NUMERIC)


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of each categorical value seen in training."""
    rows = split_rows(valid_feed(spark, root))
    vocab = FE.fit_vocabulary(rows.filter(F.col("split") == "train"), C.CATEGORICAL)
    return FE.one_hot(rows, vocab, ["txn_id"], C.CATEGORICAL)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the training split."""
    rows = split_rows(valid_feed(spark, root))
    return FE.class_weights(rows.filter(F.col("split") == "train"), C.LABEL)


def amount_bands(spark: SparkSession, root: str) -> DataFrame:
    """Low, medium or high amount band of each transaction."""
    t = read_table(spark, root, "txn_records").dropDuplicates(["txn_id"])
    return t.select("txn_id", "transaction_amount", FE.value_bands("transaction_amount").alias("band"))


def account_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each account's behaviour as it was known at every transaction, computed
    anew from the feed to check or replace the features it was delivered with."""
    return account_history(read_table(spark, root, "txn_records"))


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """The twelve model features of each logged request payload."""
    raw = read_table(spark, root, "predictions").dropDuplicates(["id"])
    return FE.align_features(raw, "input_features", C.FEATURES, C.CATEGORICAL,
                             aliases={"transaction_amount": "amount"}, key="id")


def feature_log(spark: SparkSession, root: str) -> DataFrame:
    """Long table of the numeric payload fields of every logged request."""
    raw = read_table(spark, root, "predictions").dropDuplicates(["id"])
    return (FE.numeric_fields(raw, "input_features", "id")
            .withColumnRenamed("id", "prediction_row_id"))


def inject_drift(spark: SparkSession, root: str) -> DataFrame:
    """Reference transactions as they would look after drift."""
    t = read_table(spark, root, "txn_records").filter(F.col("event_time") < ts_lit(C.DRIFT_START))
    out = FE.inject_drift(t, "txn_id", C.NEW_REGIONS, C.NEW_MERCHANTS, seed=SEED)
    return out.select("txn_id", "transaction_amount", "average_transaction_amount", "device_type",
                      "region", "merchant_category", "is_fraud")
