"""Colour expressions for map layers."""

# RGB stops of the sequential colour ramp at 0, 0.5 and 1.
COLOR_RAMP = ((13, 8, 135), (204, 71, 120), (240, 249, 33))


def interpolate_color(t: str) -> list[str]:
    """Return RGB expressions for position ``t`` on the colour ramp, clamping ``t`` to [0, 1]."""
    clamped = f"least(greatest({t}, 0D), 1D)"
    return [
        f"int(rint(if({clamped} <= 0.5D, {low} + {middle - low} * (2 * {clamped}), {middle} + {high - middle} * (2 * {clamped} - 1))))"
        for low, middle, high in zip(*COLOR_RAMP)
    ]
