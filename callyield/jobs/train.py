"""Training job: fit and save a message-scoring model from the stored call history."""

from pyspark.sql import DataFrame

from callyield import bank
from callyield.models.logistic import LogisticModel, fit


def train_message_model(history: DataFrame, path: str) -> LogisticModel:
    """Fit a model on the pre-call features, using their message field names, and save it.

    Each run adds a version under ``path``; a stream loads the latest version at startup.
    """
    feature_cols = [bank.WIRE_NAMES.get(name, name) for name in bank.PRE_CALL_FEATURES]
    model = fit(
        bank.with_wire_names(history), feature_cols, bank.SUBSCRIBED, bank.BIN_EDGES
    )
    model.save(history.sparkSession, path)
    return model
