"""Jobs that build the dashboard tiles and the severity model from the registers."""

from datetime import datetime
from uuid import uuid4

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.times import timestamp_ntz_literal
from tallybook.operators import indicators, triage
from tallybook.run import Run
from tallybook.sources.store import Store

HEADLINE_TABLE = "dashboard_headline"
SCOPE_TILES_TABLE = "dashboard_scopes"
SEVERITY_SUGGESTIONS_TABLE = "severity_suggestions"
SEVERITY_MODELS = "severity_models"


def refresh_headline(
    store: Store, requests: DataFrame, incidents: DataFrame, run: Run | None = None
) -> DataFrame:
    """Overwrite the headline tiles table and return its new contents."""
    table = store.table(HEADLINE_TABLE)
    table.overwrite(
        indicators.headline(requests, incidents, (run or Run.start()).time.date())
    )
    return table.read()


def refresh_scope_tiles(
    store: Store, requests: DataFrame, incidents: DataFrame, run: Run | None = None
) -> DataFrame:
    """Overwrite the table of tiles for all filter combinations and return its new contents."""
    table = store.table(SCOPE_TILES_TABLE)
    today = (run or Run.start()).time.date()
    table.overwrite(indicators.compute_tiles_by_scope(requests, incidents, today))
    return table.read()


def suggest_severities(
    store: Store, incidents: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Train on labeled incidents detected before `train_cutoff`, and score all other incidents.

    The model is saved and then reloaded for scoring. Its path and its accuracy on the labeled
    holdout incidents are appended to the `severity_models` table. Returns the suggestions.
    """
    is_training_row = triage.valid_severity().isNotNull() & (
        F.col("fec_deteccion") < timestamp_ntz_literal(train_cutoff)
    )
    model_path = store.path(f"models/severity-{uuid4().hex}")
    triage.train_severity_model(incidents.where(is_training_row)).save(model_path)

    suggestions = store.table(SEVERITY_SUGGESTIONS_TABLE)
    scoring_df = incidents.where(~is_training_row.eqNullSafe(True))
    suggestions.overwrite(
        triage.suggest_severity(scoring_df, LogisticRegressionModel.load(model_path))
    )

    metadata = {
        "model_path": F.lit(model_path),
        "trained_until": timestamp_ntz_literal(train_cutoff),
    }
    store.table(SEVERITY_MODELS).append(
        triage.accuracy(suggestions.read()).withColumns(metadata)
    )
    return suggestions.read()
