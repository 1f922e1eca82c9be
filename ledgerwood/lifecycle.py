"""Model lifecycle constants and enums shared by training, promotion, scoring and reporting."""

from enum import StrEnum

MODEL_NAME = "CustomerClassificationModel"
EXPERIMENT = "sk-classification"
CHAMPION = "champion"
CHALLENGER = "challenger"
CHAMPION_URI = f"models:/{MODEL_NAME}@{CHAMPION}"
CHALLENGER_URI = f"models:/{MODEL_NAME}@{CHALLENGER}"

# A model is eligible for production when its accuracy is strictly above this threshold.
ACCURACY_THRESHOLD = 0.75

DEFAULT_RUN_ID = "default_run"


class Step(StrEnum):
    """Steps of the training and inference flows. Values are their asset names in the run log."""

    RAW_CUSTOMERS = "training_data"
    FEATURES = "feature_engineer_data"
    SNAPSHOT = "load_training_data"
    TRAINING = "create_training_job"
    PROMOTION = "check_and_register_model"
    CHALLENGE = "promote_challenger"
    ROLLBACK = "roll_back_model"
    RAW_IDS = "inference_data"
    ENRICHMENT = "enrich_inference_data"
    SCORING = "perform_inference"
    OUTCOMES = "attach_outcomes"


class Status(StrEnum):
    """Step status recorded in a run log event."""

    RUNNING = "RUNNING"
    SUCCEEDED = "SUCCEEDED"
    FAILED = "FAILED"
    CANCELLED = "CANCELLED"
