"""Reference frequencies of character classes and the most common words in each language's prose."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LanguageReference:
    """Reference character class and word frequencies for one language.

    ``class_shares`` is ordered as lowercase, whitespace, uppercase, digits, punctuation and other.
    """

    lang: str | None
    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


def _parse_word_frequencies(words_and_counts: str) -> dict[str, float]:
    return {
        word: int(count) / 1000
        for word, count in map(str.split, words_and_counts.split(","))
    }


# Rounded frequencies in general written prose. Word counts are per thousand words.
PROSE_REFERENCES = (
    LanguageReference(
        "de",
        (0.785, 0.14, 0.04, 0.005, 0.029, 0.001),
        _parse_word_frequencies(
            """der 33, die 32, und 26, in 18, den 12, von 11, zu 10, das 10, mit 9, sich 8, des 8, auf 8, für 7,
            ist 7, im 7, dem 7, nicht 7, ein 6, eine 6, als 5"""
        ),
    ),
    LanguageReference(
        "en",
        (0.77, 0.17, 0.025, 0.005, 0.029, 0.001),
        _parse_word_frequencies(
            """the 60, of 30, and 27, to 25, a 21, in 19, that 11, is 10, it 9, for 9, was 9, on 7, with 7, as 6,
            be 6, by 5, at 5, this 5, are 5, from 4"""
        ),
    ),
    LanguageReference(
        "es",
        (0.78, 0.165, 0.02, 0.005, 0.029, 0.001),
        _parse_word_frequencies(
            """de 65, la 40, que 30, el 30, en 27, y 27, a 21, los 17, se 13, del 12, las 11, un 11, por 10, con 10,
            no 9, una 9, su 7, para 7, es 7, al 6"""
        ),
    ),
    LanguageReference(
        "fr",
        (0.775, 0.16, 0.02, 0.005, 0.039, 0.001),
        _parse_word_frequencies(
            """de 50, la 27, le 22, et 21, les 18, à 17, des 16, en 12, un 11, du 10, une 9, que 9, est 8, pour 7,
            qui 7, dans 7, par 6, pas 5, au 5, sur 5"""
        ),
    ),
)
