"""Expressions over arrays of per-class scores."""

from collections.abc import Sequence

from podsift.functions.sql import literal

REJECTED = -1
REJECTION_THRESHOLD = 0.4


def argmax(scores: str) -> str:
    """Return the 0-based index of the highest score, breaking ties by lowest index."""
    return f"int(array_position({scores}, array_max({scores})) - 1)"


def reject_low_confidence(
    class_code: str, confidence: str, threshold: float = REJECTION_THRESHOLD
) -> str:
    """Return the class code, or ``REJECTED`` if the confidence is non-null and strictly below the threshold."""
    return f"IF({confidence} < {literal(threshold)}, {REJECTED}, {class_code})"


def are_valid_scores(scores: str, n_classes: int) -> str:
    """Check that the array contains exactly one finite score per class. The result is never null."""
    finite_checks = [
        f"abs(get({scores}, {class_code})) < double('inf')"
        for class_code in range(n_classes)
    ]
    return f"coalesce(size({scores}) = {n_classes} AND {' AND '.join(finite_checks)}, false)"


def class_name(class_code: str, names: Sequence[str]) -> str:
    """Look up the name of a class code. Return null for rejected predictions and unknown codes."""
    return f"get({literal(names)}, {class_code})"
