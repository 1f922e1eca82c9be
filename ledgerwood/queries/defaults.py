"""Default dates and models for the queries."""

from datetime import UTC, date, datetime

from ledgerwood.lifecycle import MODEL_NAME
from ledgerwood.operators.forest import ForestSettings
from ledgerwood.operators.python_models import Scorecard

RUN_TIME = datetime(2025, 7, 15, 6, 30, 0, 250_000, UTC)
FIRST_UNSEEN_DELIVERY = date(2025, 7, 8)

TRAINING_CUTOFF = "2025-04-01T00:00:00.000Z"
TRAINING_SET_TAKEN_AT = datetime(2025, 4, 20, tzinfo=UTC)
LATER_CUTOFF = "2025-06-01T00:00:00.000Z"
MONTHLY_CUTOFFS = tuple(f"2025-{month:02d}-01T00:00:00.000Z" for month in range(2, 8))
COMPACTION_HORIZON = datetime(2025, 5, 1, tzinfo=UTC)

SCORING_ADDRESS = f"models:/{MODEL_NAME}/5"
SCORED_AT = datetime(2025, 7, 2, 6, 30, tzinfo=UTC)
SCORECARD = Scorecard(
    {
        "spending_score": 2000,
        "annual_income": 1,
        "credit_score": 250,
        "num_of_children": -4000,
        "employment_status_unemployed": -13000,
    },
    cutoff=320_000,
)
FOREST_CANDIDATES = tuple(
    ForestSettings(max_depth=depth, max_bins=bins)
    for depth in (4, 8, 16)
    for bins in (32, 128)
)
