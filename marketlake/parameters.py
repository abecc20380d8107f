"""Job parameter validation, run before any data is read."""

from collections.abc import Collection


def require_between(name: str, value: float, low: float, high: float) -> None:
    """Raise ``ValueError`` unless ``low <= value <= high``."""
    if not low <= value <= high:
        raise ValueError(f"{name} must be from {low} to {high}, not {value}")


def require_one_of(name: str, choices: Collection[str], *values: str) -> None:
    """Raise ``ValueError`` unless every value is in ``choices``."""
    for value in values:
        if value not in choices:
            raise ValueError(
                f"unknown {name} {value!r}; choose from {', '.join(choices)}"
            )
