"""SQL expressions for rounding and medians whose results are independent of summation order."""

from wakemap.functions.literals import double

# Values within this tolerance are treated as equal, so floating-point error cannot flip a comparison or rounding tie.
TOLERANCE = 1e-9


def round_half_up(value: str, decimals: int) -> str:
    """Round ``value`` half up to ``decimals`` decimal places."""
    scale = 10**decimals
    return f"floor(({value}) * {scale} + {double(0.5 + TOLERANCE * scale)}) / {double(scale)}"


def rounded_mean(value: str) -> str:
    """Build an aggregate for the mean of non-negative integers, rounded half up to an integer."""
    return f"(2 * sum({value}) + count({value})) DIV (2 * count({value}))"


def sorted_median(values: str) -> str:
    """Return the exact median of a sorted array, or null if it is empty."""
    return f"(get({values}, int((size({values}) - 1) DIV 2)) + get({values}, int(size({values}) DIV 2))) / 2"
