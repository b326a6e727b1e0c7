"""Column expressions for health records, which hold a unit's predicted RUL and anomaly result for one cycle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.functions.numbers import clamp, is_finite


def anomaly_score(decision: Column) -> Column:
    """Convert an isolation forest decision value to an anomaly score in [0, 1]. Inliers score 0."""
    return clamp(-decision, 0, 1)


def is_anomaly(decision: Column) -> Column:
    return decision < 0


def health_status(anomaly_flag: Column) -> Column:
    """Return the status label shown to operators. It depends only on the anomaly flag, not on the predicted RUL."""
    return F.when(anomaly_flag, "Critical").when(~anomaly_flag, "Healthy")


def is_valid_record() -> Column:
    """Check that all five health fields are non-null, RUL and score are finite, and the score is non-negative."""
    has_required_fields = (
        F.isnotnull("unit_number") & F.isnotnull("cycle") & F.isnotnull("is_anomaly")
    )
    score = F.col("anomaly_score")
    return (
        has_required_fields
        & is_finite(F.col("predicted_rul"))
        & is_finite(score)
        & (score >= 0)
    )
