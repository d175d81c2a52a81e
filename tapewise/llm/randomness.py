"""Statistical tests of whether a token was sampled uniformly from its encoding's alphabet."""

import math
import string
from collections import Counter
from itertools import pairwise

# Each encoding's alphabet, split into character classes. Order matters: the first one that covers a token is used.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "-_"),
}
ALPHABETS = {name: "".join(classes) for name, classes in ENCODINGS.items()}


def infer_encoding(token: str) -> str | None:
    return next(
        (name for name, alphabet in ALPHABETS.items() if not token.strip(alphabet)),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of all tests using Simes' method. A small value indicates a non-random token."""
    p_values = sorted(run_randomness_tests(token, encoding).values())
    return min(
        p_value * len(p_values) / rank for rank, p_value in enumerate(p_values, 1)
    )


def run_randomness_tests(token: str, encoding: str) -> dict[str, float]:
    """Return the p-value of each test. The token must have at least two characters."""
    alphabet = ALPHABETS[encoding]
    counts = Counter(token)
    expected = len(token) / len(alphabet)
    class_counts = [
        (sum(counts[symbol] for symbol in char_class), expected * len(char_class))
        for char_class in ENCODINGS[encoding]
    ]

    # Standardise the alphabet indices so they have mean 0 and variance 1 for a random token.
    std_dev = math.sqrt((len(alphabet) ** 2 - 1) / 12)
    z_scores = {
        symbol: (alphabet.index(symbol) - (len(alphabet) - 1) / 2) / std_dev
        for symbol in counts
    }
    products = [z_scores[first] * z_scores[second] for first, second in pairwise(token)]
    sign_changes = sum(product < 0 for product in products)
    return {
        "symbols": chi_squared_tail(
            sum(n * n for n in counts.values()) / expected - len(token),
            len(alphabet) - 1,
        ),
        "classes": chi_squared_tail(
            sum((n - n_expected) ** 2 / n_expected for n, n_expected in class_counts),
            len(class_counts) - 1,
        ),
        "runs": _two_sided_p_value(
            (2 * sign_changes - len(products)) / math.sqrt(len(products))
        ),
        "serial_correlation": _two_sided_p_value(
            sum(products) / math.sqrt(len(products))
        ),
    }


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared upper-tail probability, using the closed form for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_stat, is_odd = statistic / 2, dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    series_sum = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series_sum + is_odd * math.erfc(math.sqrt(half_stat)))


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
