"""Expressions for multi-horizon forecasts."""

from collections.abc import Sequence

from barflow.settings import HORIZONS


def explode_horizons(**templates: str) -> str:
    """Build a ``stack`` expression that yields one row per horizon and one column per template.

    In a template, ``{k}`` is replaced by the horizon and ``{i}`` by its zero-based index.
    """
    exprs = (
        template.format(k=k, i=i)
        for i, k in enumerate(HORIZONS)
        for template in templates.values()
    )
    return f"stack({len(HORIZONS)}, {', '.join(exprs)}) as ({', '.join(templates)})"


def horizon_weights(decay: float, num_horizons: int = len(HORIZONS)) -> list[float]:
    """Return geometric loss weights that sum to 1. A decay of 0.7 gives 0.7, 0.21 and 0.09."""
    return [decay * (1 - decay) ** i for i in range(num_horizons - 1)] + [
        (1 - decay) ** (num_horizons - 1)
    ]


def horizon_weighted_loss(losses: Sequence[str], decay: str) -> str:
    """Return the sum of ``losses`` weighted as in ``horizon_weights``, with a per-row ``decay``."""
    first_loss, *remaining_losses = losses
    if not remaining_losses:
        return first_loss
    return f"({decay} * {first_loss} + (1 - {decay}) * {horizon_weighted_loss(remaining_losses, decay)})"


def direction_matches(forecast: str, actual: str) -> str:
    """Return 1 if both values are positive or neither is, else 0. Used for directional accuracy in evaluation."""
    return f"double(({forecast} > 0) = ({actual} > 0))"


def strict_sign_matches(forecast: str, actual: str) -> str:
    """Return 1 if both values are positive or both negative, else 0. Used for directional accuracy in monitoring."""
    return f"double({forecast} * {actual} > 0)"
