"""Map values to labels using thresholds or code lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_by_threshold(
    value: Column, thresholds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the label with the highest threshold that `value` meets, or `otherwise` if null or unmatched."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return F.coalesce(
        *(F.when(value >= thresholds[label], label) for label in sorted_labels),
        F.lit(otherwise)
    )


def label_by_membership(
    value: Column, label_codes: Mapping[str, Sequence[str]], otherwise: str
) -> Column:
    """Return the first label whose code list contains `value`, or `otherwise` if null or unmatched."""
    return F.coalesce(
        *(F.when(value.isin(*codes), label) for label, codes in label_codes.items()),
        F.lit(otherwise)
    )
